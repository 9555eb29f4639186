-- uses: payloads, conformed
SELECT source_uri, line_no, event_class, t AS event_time, arrived_at AT TIME ZONE 'UTC' AS arrived_at,
  (us // 1000000)::BIGINT AS lateness_s
FROM (
  SELECT *, epoch_us(arrived_at) - epoch_us(t) AS us FROM (
    SELECT *, coalesce(completion_time, TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS t
    FROM conformed) AS a
) AS b
WHERE us > 3600000000
