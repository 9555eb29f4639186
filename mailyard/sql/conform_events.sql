-- uses: payloads, conformed
SELECT event_class, etl_time, "timestamp", "source", account, message_id, "from", "to",
  messageId, subject, event_time, event_type, event_subclass, event_recipients, event_data,
  bucket, filename, completion_time
FROM conformed
