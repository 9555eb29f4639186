-- uses: payloads, conformed
WITH m AS (
  SELECT message_id, min(TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS st,
    count_if(event_class = 'delivery') AS d, count_if(event_class = 'open') AS o,
    count_if(event_class = 'click') AS c
  FROM conformed WHERE message_id IS NOT NULL GROUP BY message_id
)
SELECT hour(st)::INT AS send_hour, count(*)::BIGINT AS messages, count_if(d > 0)::BIGINT AS delivered,
  count_if(o > 0)::BIGINT AS opened, count_if(c > 0)::BIGINT AS clicked,
  CASE WHEN count_if(d > 0) > 0 THEN count_if(o > 0) / count_if(d > 0) END AS open_rate
FROM m WHERE st IS NOT NULL GROUP BY hour(st)
