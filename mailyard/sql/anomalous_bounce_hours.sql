-- uses: distinct_raw, payloads[distinct_raw], conformed
WITH b AS (
  SELECT account,
    date_trunc('hour', coalesce(completion_time, TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC')) AS hour
  FROM conformed WHERE event_class = 'bounce' AND account IS NOT NULL
), h AS (
  SELECT account, hour, count(*) AS bounces FROM b WHERE hour IS NOT NULL GROUP BY account, hour
), s AS (
  SELECT account, sum(bounces) AS tot, sum(bounces * bounces) AS sq,
    (epoch(max(hour)) - epoch(min(hour))) / 3600 + 1 AS hours
  FROM h GROUP BY account
), st AS (
  SELECT account, tot / hours AS mean, sqrt(greatest(sq / hours - pow(tot / hours, 2), 0)) AS std FROM s
)
SELECT h.account, h.hour, h.bounces::BIGINT AS bounces, st.mean, st.std,
  (h.bounces - st.mean) / st.std AS z
FROM h JOIN st ON h.account = st.account
WHERE h.bounces >= 5 AND st.std > 0 AND (h.bounces - st.mean) / st.std >= 3
