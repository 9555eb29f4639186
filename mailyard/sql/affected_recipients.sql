-- uses: payloads, conformed
SELECT message_id, event_class, event_type, event_subclass, completion_time,
  lower(trim(json_extract_string(r, '$.emailAddress'))) AS recipient,
  json_extract_string(r, '$.status') AS status,
  json_extract_string(r, '$.diagnosticCode') AS diagnostic_code
FROM (
  SELECT *, unnest(json_extract(event_recipients, '$[*]')) AS r
  FROM conformed WHERE event_type <> ''
) AS e
