-- Stand-in requests at message grain: hash-drawn region and delay.
SELECT message_id, recipient,
  t - to_seconds(((('0x' || substr(md5(message_id || ':delay'), 1, 8))::BIGINT % 8 + 1) // 2)) AS request_time,
  CASE (('0x' || substr(md5(message_id || ':region'), 1, 8))::BIGINT % 20)
    WHEN 1 THEN 'LATAM' WHEN 2 THEN 'APAC' WHEN 3 THEN 'EU' ELSE 'NA' END AS region
FROM (
  SELECT message_id, max("to") AS recipient, min(completion_time) AS t
  FROM conformed WHERE message_id IS NOT NULL GROUP BY message_id
) AS m
