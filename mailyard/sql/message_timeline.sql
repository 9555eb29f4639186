-- uses: payloads, conformed
WITH r AS (
  SELECT message_id, event_class, source_uri, line_no,
    coalesce(completion_time, TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS t,
    CASE event_class WHEN 'send' THEN 0 WHEN 'reject' THEN 1 WHEN 'delivery' THEN 2 WHEN 'bounce' THEN 3
      WHEN 'open' THEN 4 WHEN 'click' THEN 5 WHEN 'complaint' THEN 6 ELSE 7 END AS cr
  FROM conformed WHERE message_id IS NOT NULL
), o AS (
  SELECT *, row_number() OVER w AS seq, lag(event_class) OVER w AS prev_class, lag(t) OVER w AS prev_t
  FROM r WHERE t IS NOT NULL
  WINDOW w AS (PARTITION BY message_id ORDER BY t, cr, source_uri, line_no)
)
SELECT message_id, seq::INT AS seq, event_class, t AS event_time, prev_class,
  floor((epoch_us(t) - epoch_us(prev_t)) / 1000.0) / 1000.0 AS gap_s
FROM o
