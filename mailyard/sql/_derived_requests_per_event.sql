-- Stand-in requests at event grain: one per conformed event.
SELECT message_id, recipient,
  t - to_seconds(((('0x' || substr(md5(k || ':delay'), 1, 8))::BIGINT % 8 + 1) // 2)) AS request_time,
  CASE (('0x' || substr(md5(k || ':region'), 1, 8))::BIGINT % 20)
    WHEN 1 THEN 'LATAM' WHEN 2 THEN 'APAC' WHEN 3 THEN 'EU' ELSE 'NA' END AS region
FROM (
  SELECT message_id, "to" AS recipient, completion_time AS t,
    concat_ws(':', message_id, event_class, event_time) AS k
  FROM conformed
) AS e
