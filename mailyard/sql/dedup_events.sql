WITH g AS (
  SELECT min({'a': arrived_at, 's': source_uri, 'l': line_no}) AS f, count(*)::BIGINT AS copies,
    any_value(mail.messageId) AS message_id, any_value(eventType) AS event_type
  FROM mail_events
  GROUP BY eventType, send, delivery, "open", click, bounce, complaint, reject, mail
)
SELECT f.s AS source_uri, f.l AS line_no, f.a AT TIME ZONE 'UTC' AS arrived_at, message_id,
  event_type, copies
FROM g
