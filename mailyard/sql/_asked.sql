-- Distinct addresses of every send request.
SELECT * FROM (
  SELECT request_id, message_id, request_time,
    unnest(list_distinct(list_transform(recipient, lambda a: lower(trim(a))))) AS recipient
  FROM send_requests
) AS a WHERE recipient <> ''
