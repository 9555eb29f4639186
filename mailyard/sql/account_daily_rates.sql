-- uses: distinct_raw, payloads[distinct_raw], conformed
WITH d AS (
  SELECT account, CAST(t AS DATE) AS day,
    count_if(event_class = 'delivery')::BIGINT AS deliveries,
    count_if(event_class = 'bounce')::BIGINT AS bounces,
    count_if(event_class = 'complaint')::BIGINT AS complaints
  FROM (SELECT *, coalesce(completion_time, TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS t
        FROM conformed) AS c
  WHERE t IS NOT NULL
  GROUP BY account, CAST(t AS DATE)
)
SELECT account, day, deliveries, bounces, complaints,
  CASE WHEN deliveries + bounces > 0 THEN bounces / (deliveries + bounces) END AS bounce_rate,
  CASE WHEN deliveries > 0 THEN complaints / deliveries END AS complaint_rate
FROM d
