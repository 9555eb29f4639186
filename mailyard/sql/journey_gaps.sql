-- uses: payloads, conformed, journey
SELECT message_id, 'send' AS missing, completion_time AS last_event FROM journey
WHERE message_id IS NOT NULL AND sent = 0
UNION ALL
SELECT message_id, 'delivery', completion_time FROM journey
WHERE message_id IS NOT NULL AND delivered = 0 AND (opened > 0 OR clicked > 0)
UNION ALL
SELECT message_id, 'outcome', completion_time FROM journey
WHERE message_id IS NOT NULL AND sent > 0
  AND greatest(rejected, delivered, bounced, opened, clicked, complained) = 0
