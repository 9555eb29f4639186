SELECT eventType AS event_type,
  nullif(regexp_extract(source_uri, '/(?:landing|inbox)/([^/]+)/', 1), '') AS folder,
  count(*)::BIGINT AS "rows", min(arrived_at) AT TIME ZONE 'UTC' AS first_arrival,
  max(arrived_at) AT TIME ZONE 'UTC' AS last_arrival
FROM mail_events
WHERE eventType IS NULL
   OR lower(eventType) NOT IN ('send', 'delivery', 'open', 'click', 'bounce', 'complaint', 'reject')
GROUP BY 1, 2
