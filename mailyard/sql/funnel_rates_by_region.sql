-- uses: payloads, conformed, journey
WITH req AS (
  SELECT DISTINCT upper(trim(region)) AS region, message_id FROM send_requests
), m AS (
  SELECT req.region, j.message_id AS jm, j.delivered > 0 AS d, j.opened > 0 AS o, j.clicked > 0 AS c
  FROM req LEFT JOIN journey AS j ON req.message_id = j.message_id AND j.message_id IS NOT NULL
), g AS (
  SELECT region, count(jm)::BIGINT AS messages, count_if(d)::BIGINT AS delivered,
    count_if(o)::BIGINT AS opened, count_if(c)::BIGINT AS clicked
  FROM m GROUP BY region
)
SELECT region, messages, delivered, opened, clicked,
  CASE WHEN messages > 0 THEN delivered / messages END AS delivery_rate,
  CASE WHEN delivered > 0 THEN opened / delivered END AS open_rate,
  CASE WHEN opened > 0 THEN clicked / opened END AS click_rate
FROM g
