-- uses: payloads, conformed, named
WITH m AS (
  SELECT message_id, bool_or(event_class = 'open') AS opened,
    min((list_filter(mail.tags, lambda e: e.name = 'campaign')[1])."values"[1]) AS campaign
  FROM conformed WHERE message_id IS NOT NULL GROUP BY message_id
), r AS (
  SELECT message_id, recipient, campaign, opened, min(completion_time) AS t
  FROM named JOIN m USING (message_id)
  WHERE event_class = 'delivery' AND completion_time IS NOT NULL AND campaign IS NOT NULL
  GROUP BY ALL
), met AS (
  SELECT DISTINCT a.message_id, a.recipient, a.campaign, a.opened, b.campaign AS other
  FROM r AS a LEFT JOIN r AS b ON a.recipient = b.recipient AND a.campaign <> b.campaign
    AND b.t BETWEEN a.t - INTERVAL 72 HOUR AND a.t + INTERVAL 72 HOUR
)
SELECT campaign, other, count(*)::BIGINT AS reaches, avg(opened::INT) AS open_rate
FROM met GROUP BY campaign, other
