-- uses: payloads, conformed
WITH c AS (
  SELECT *, (list_filter(mail.tags, lambda e: e.name = 'campaign')[1])."values"[1] AS campaign
  FROM conformed WHERE message_id IS NOT NULL
), m AS (
  SELECT message_id, max(campaign) AS campaign,
    count_if(event_class = 'send') AS sent, count_if(event_class = 'delivery') AS delivered,
    count_if(event_class = 'bounce') AS bounced, count_if(event_class = 'open') AS opened,
    count_if(event_class = 'click') AS clicked, count_if(event_class = 'complaint') AS complained
  FROM c GROUP BY message_id
)
SELECT campaign, count(*)::BIGINT AS messages, count_if(sent > 0)::BIGINT AS sent,
  count_if(delivered > 0)::BIGINT AS delivered, count_if(bounced > 0)::BIGINT AS bounced,
  count_if(opened > 0)::BIGINT AS opened, count_if(clicked > 0)::BIGINT AS clicked,
  count_if(complained > 0)::BIGINT AS complained
FROM m GROUP BY campaign
