-- uses: payloads, conformed
SELECT r.request_id, r.message_id, (r.request_time AT TIME ZONE 'UTC') AS request_time, r.region
FROM send_requests AS r
WHERE r.message_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM conformed AS c WHERE c.message_id = r.message_id)
