-- uses: payloads, conformed
SELECT event_class, "timestamp", account, message_id,
  list_transform("to", lambda a: sha256('example-secret' || lower(trim(a)))) AS "to",
  event_type, event_subclass,
  list_transform(json_extract(event_recipients, '$[*]'),
    lambda r: sha256('example-secret' || lower(trim(json_extract_string(r, '$.emailAddress'))))) AS affected,
  completion_time
FROM conformed
