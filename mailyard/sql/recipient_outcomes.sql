-- uses: payloads, conformed, named, asked
WITH told AS (
  SELECT message_id, recipient, completion_time,
    CASE event_class WHEN 'complaint' THEN 1 WHEN 'bounce' THEN 2 ELSE 3 END AS place
  FROM named
  UNION ALL
  SELECT message_id, a.recipient, c.completion_time, 4
  FROM (SELECT DISTINCT message_id, recipient FROM asked) AS a JOIN conformed AS c USING (message_id)
  WHERE c.event_class = 'reject'
), decided AS (
  SELECT message_id, recipient, place, min(completion_time) AS outcome_time FROM told
  GROUP BY message_id, recipient, place
  QUALIFY row_number() OVER (PARTITION BY message_id, recipient ORDER BY place) = 1
)
SELECT request_id, recipient, message_id,
  coalesce(['complained', 'bounced', 'delivered', 'rejected'][place], 'unreported') AS outcome, outcome_time
FROM asked LEFT JOIN decided USING (message_id, recipient)
