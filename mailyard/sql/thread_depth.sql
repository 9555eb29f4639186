WITH RECURSIVE mails AS (
  SELECT mail FROM mail_events WHERE mail.messageId IS NOT NULL
  UNION ALL SELECT mail FROM desk_mail_events WHERE mail.messageId IS NOT NULL
), sent AS (
  SELECT mail.messageId AS id, min(TRY_CAST(mail."timestamp" AS TIMESTAMPTZ)) AT TIME ZONE 'UTC' AS t
  FROM mails GROUP BY mail.messageId
), named AS (
  SELECT id, h.value AS ref FROM (SELECT mail.messageId AS id, unnest(mail.headers) AS h FROM mails)
  WHERE lower(h.name) IN ('in-reply-to', 'references')
), links AS (
  SELECT DISTINCT named.id AS a, mails.mail.messageId AS b
  FROM named JOIN mails ON named.ref = mails.mail.commonHeaders.messageId WHERE named.id <> mails.mail.messageId
), sides AS (
  SELECT a, b FROM links UNION SELECT b, a FROM links
), reach AS (
  SELECT a AS id, a AS other FROM sides
  UNION SELECT reach.id, sides.b FROM reach JOIN sides ON sides.a = reach.other
), threads AS (
  SELECT id, min(other) AS thread_id FROM reach GROUP BY id
), replies AS (
  SELECT a, b FROM links JOIN sent AS x ON x.id = a JOIN sent AS y ON y.id = b WHERE y.t < x.t
  QUALIFY row_number() OVER (PARTITION BY a ORDER BY y.t DESC, b) = 1
), chains AS (
  SELECT a AS id, b AS at, 1 AS length FROM replies
  UNION ALL SELECT chains.id, replies.b, length + 1 FROM chains JOIN replies ON replies.a = chains.at
), depths AS (
  SELECT id, max(length) AS length FROM chains GROUP BY id
), found AS (
  SELECT thread_id, count(*) AS thread_size, coalesce(max(length), 0)::BIGINT AS depth, min(t) AS first_sent,
    max(t) FILTER (WHERE length IS NOT NULL) AS last_reply
  FROM threads JOIN sent USING (id) LEFT JOIN depths USING (id) GROUP BY thread_id
)
SELECT *, floor((epoch_us(last_reply) - epoch_us(first_sent)) / 1000.0) / 1000.0 AS span_s FROM found
