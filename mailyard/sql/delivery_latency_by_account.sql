-- uses: distinct_raw, payloads[distinct_raw], conformed
WITH l AS (
  SELECT account, floor((epoch_us(completion_time) - epoch_us(TRY_CAST("timestamp" AS TIMESTAMPTZ))) / 1000.0) AS v
  FROM conformed
  WHERE event_class = 'delivery' AND completion_time IS NOT NULL
    AND TRY_CAST("timestamp" AS TIMESTAMPTZ) IS NOT NULL
), r AS (
  SELECT account, v, row_number() OVER (PARTITION BY account ORDER BY v) AS rn,
    count(*) OVER (PARTITION BY account) AS n
  FROM l
)
SELECT account, any_value(n)::BIGINT AS deliveries,
  max(CASE WHEN rn = (n * 50 + 99) // 100 THEN v END)::BIGINT AS p50_ms,
  max(CASE WHEN rn = (n * 95 + 99) // 100 THEN v END)::BIGINT AS p95_ms,
  max(v)::BIGINT AS max_ms
FROM r GROUP BY account
