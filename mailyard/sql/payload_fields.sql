-- uses: payloads, conformed
SELECT source_uri, line_no, event_class, event_time, event_type, event_subclass,
  event_recipients, completion_time
FROM conformed
