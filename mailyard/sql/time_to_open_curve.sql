-- uses: payloads, conformed
WITH i AS (
  SELECT * FROM conformed WHERE message_id IS NOT NULL AND completion_time IS NOT NULL
), m AS (
  SELECT min(account) AS account, min(completion_time) FILTER (event_class = 'delivery') AS delivered,
    min(completion_time) FILTER (event_class = 'open') AS opened
  FROM i GROUP BY message_id
), a AS (
  SELECT account, opened IS NOT NULL AS is_open, greatest(0, date_diff('microsecond', delivered,
    coalesce(opened, (SELECT max(completion_time) FROM i))) // 3600000000) AS hour
  FROM m WHERE delivered IS NOT NULL
), h AS (
  SELECT account, hour, count(*)::BIGINT AS opened,
    (SELECT count(*) FROM a AS r WHERE r.account IS NOT DISTINCT FROM a.account AND r.hour >= a.hour)::BIGINT AS at_risk
  FROM a WHERE is_open GROUP BY account, hour
)
SELECT account, hour::BIGINT AS hour, at_risk, opened,
  1 - product(1 - opened / at_risk) OVER (PARTITION BY account ORDER BY hour) AS opened_share
FROM h
