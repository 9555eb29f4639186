-- uses: payloads, conformed
WITH fr AS (
  SELECT message_id, min({'t': request_time, 'id': request_id, 'r': region}) AS f
  FROM send_requests WHERE message_id IS NOT NULL GROUP BY message_id
), d AS (
  SELECT message_id, min(completion_time) AS delivered FROM conformed
  WHERE event_class = 'delivery' AND message_id IS NOT NULL AND completion_time IS NOT NULL
  GROUP BY message_id
), l AS (
  SELECT fr.f.r AS region, floor((epoch_us(d.delivered) - epoch_us(fr.f.t)) / 1000.0) AS v
  FROM fr JOIN d ON fr.message_id = d.message_id
), r AS (
  SELECT region, v, row_number() OVER (PARTITION BY region ORDER BY v) AS rn,
    count(*) OVER (PARTITION BY region) AS n
  FROM l
)
SELECT region, any_value(n)::BIGINT AS messages,
  max(CASE WHEN rn = (n * 50 + 99) // 100 THEN v END)::BIGINT AS p50_ms,
  max(CASE WHEN rn = (n * 90 + 99) // 100 THEN v END)::BIGINT AS p90_ms
FROM r GROUP BY region
