SELECT message_id, count(*)::BIGINT AS requests,
  min(request_time) AT TIME ZONE 'UTC' AS first_request,
  max(request_time) AT TIME ZONE 'UTC' AS last_request,
  count(DISTINCT region)::BIGINT AS regions
FROM send_requests WHERE message_id IS NOT NULL
GROUP BY message_id HAVING count(*) >= 2
