SELECT nullif(regexp_extract(source_uri, '/(?:landing|inbox)/([^/]+)/', 1), '') AS folder,
  eventType AS event_type, count(*)::BIGINT AS "rows"
FROM mail_events WHERE mail.messageId IS NULL
GROUP BY 1, 2
