-- uses: payloads, conformed, named, asked
WITH warnings AS (
  SELECT DISTINCT recipient, event_class, completion_time FROM named
  WHERE event_class = 'complaint' OR (event_class = 'bounce' AND permanent)
), numbered AS (SELECT *, row_number() OVER () AS n FROM asked)
SELECT request_id, recipient, message_id, request_time,
  CASE WHEN count(DISTINCT event_class) = 2 THEN 'both' ELSE min(event_class) END AS reason,
  min(completion_time) AS suppressed_since
FROM numbered JOIN warnings USING (recipient)
WHERE completion_time < request_time
GROUP BY n, request_id, recipient, message_id, request_time
