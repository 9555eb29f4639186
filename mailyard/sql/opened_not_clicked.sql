-- uses: payloads, conformed, journey
SELECT r.request_id, r.message_id, r.recipient, (r.request_time AT TIME ZONE 'UTC') AS request_time,
  r.region, j.recipient AS journey_recipient, j.completion_time, j.rejected, j.sent,
  j.delivered, j.bounced, j.opened, j.clicked, j.complained
FROM send_requests AS r JOIN journey AS j ON r.message_id = j.message_id
WHERE j.opened > 0 AND j.clicked = 0
