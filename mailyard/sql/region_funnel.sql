-- uses: payloads, conformed, journey
SELECT r.region,
  sum(j.rejected)::BIGINT AS rejected, sum(j.sent)::BIGINT AS sent,
  sum(j.bounced)::BIGINT AS bounced, sum(j.delivered)::BIGINT AS delivered,
  sum(j.complained)::BIGINT AS complained, sum(j.opened)::BIGINT AS opened,
  sum(j.clicked)::BIGINT AS clicked
FROM send_requests AS r LEFT JOIN journey AS j ON r.message_id = j.message_id
GROUP BY r.region
