-- uses: payloads, conformed
WITH m AS (
  SELECT message_id, max(account) AS account, max(subject) AS subject,
    count_if(event_class = 'delivery') AS d, count_if(event_class = 'open') AS o,
    count_if(event_class = 'click') AS c
  FROM conformed WHERE message_id IS NOT NULL GROUP BY message_id
)
SELECT account, subject, count(*)::BIGINT AS delivered, count_if(o > 0)::BIGINT AS opened,
  count_if(c > 0)::BIGINT AS clicked, count_if(o > 0) / count(*) AS open_rate
FROM m WHERE d > 0 GROUP BY account, subject
