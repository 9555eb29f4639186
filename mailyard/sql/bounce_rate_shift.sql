-- uses: distinct_raw, payloads[distinct_raw], conformed
WITH e AS (
  SELECT account, completion_time AS t, (event_class = 'bounce')::BIGINT AS bounce FROM conformed
  WHERE event_class IN ('delivery', 'bounce') AND account IS NOT NULL AND completion_time IS NOT NULL
), r AS (
  SELECT account, t, count(*) OVER a AS n, sum(bounce) OVER a AS b,
    count(*) OVER (a ORDER BY t) AS events, sum(bounce) OVER (a ORDER BY t) AS bounces
  FROM e WINDOW a AS (PARTITION BY account)
), w AS (
  SELECT *, abs(n * bounces - b * events) AS gap FROM r WHERE b > 0 AND b < n
  QUALIFY row_number() OVER (PARTITION BY account ORDER BY gap DESC, t) = 1
)
SELECT account, t AS shift_time, events AS events_before, bounces / events AS rate_before,
  n - events AS events_after, (b - bounces) / (n - events) AS rate_after,
  gap / sqrt(n::DOUBLE * b * (n - b)) AS strength
FROM w WHERE gap > 0
