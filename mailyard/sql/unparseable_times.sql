-- uses: payloads, conformed
SELECT source_uri, line_no, event_class, message_id, event_time
FROM conformed
WHERE event_time IS NOT NULL AND event_time <> '' AND completion_time IS NULL
