-- Addresses that the payloads of deliveries, bounces and complaints name.
SELECT * FROM (
  SELECT message_id, event_class, completion_time,
    lower(json_extract_string(event_data, '$.bounceType')) = 'permanent' AS permanent,
    lower(trim(unnest(CASE event_class
      WHEN 'delivery' THEN json_extract_string(event_data, '$.recipients[*]')
      WHEN 'bounce' THEN json_extract_string(event_data, '$.bouncedRecipients[*].emailAddress')
      WHEN 'complaint' THEN json_extract_string(event_data, '$.complainedRecipients[*].emailAddress') END))) AS recipient
  FROM conformed WHERE json_valid(event_data)
) AS n WHERE recipient <> ''
