SELECT source_uri, line_no, mail."timestamp" AS "timestamp",
  TRY_CAST(mail."timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS send_time,
  mail."source" AS "source", mail.sendingAccountId AS account, mail.messageId AS message_id,
  mail.destination AS destination, mail.headersTruncated AS headers_truncated,
  mail.commonHeaders."from" AS "from", mail.commonHeaders."to" AS "to",
  mail.commonHeaders.messageId AS messageId, mail.commonHeaders.subject AS subject,
  coalesce(len(mail.headers), 0)::INT AS n_headers
FROM mail_events
