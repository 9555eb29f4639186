-- uses: distinct_raw, payloads[distinct_raw], conformed
WITH b AS (
  SELECT message_id, account, completion_time, event_data FROM conformed
  WHERE event_class = 'bounce' AND json_valid(event_data)
    AND lower(json_extract_string(event_data, '$.bounceType')) = 'permanent'
), a AS (
  SELECT message_id, account, completion_time, lower(trim(json_extract_string(e, '$.emailAddress'))) AS recipient
  FROM (SELECT *, unnest(json_extract(event_data, '$.bouncedRecipients[*]')) AS e FROM b) AS x
)
SELECT recipient, count(DISTINCT message_id)::BIGINT AS messages, count(*)::BIGINT AS bounces,
  count(DISTINCT account)::BIGINT AS accounts, min(completion_time) AS first_bounce,
  max(completion_time) AS last_bounce
FROM a WHERE recipient IS NOT NULL AND recipient <> ''
GROUP BY recipient HAVING count(DISTINCT message_id) >= 2
