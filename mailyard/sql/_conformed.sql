-- Conformed events: the 18 columns, then the raw lineage columns and the envelope.
SELECT
  event_class,
  (now() AT TIME ZONE 'UTC') AS etl_time,
  mail."timestamp" AS "timestamp",
  mail."source" AS "source",
  mail.sendingAccountId AS account,
  mail.messageId AS message_id,
  mail.commonHeaders."from" AS "from",
  mail.commonHeaders."to" AS "to",
  mail.commonHeaders.messageId AS messageId,
  mail.commonHeaders.subject AS subject,
  event_time, event_type, event_subclass, event_recipients,
  payload AS event_data,
  CASE WHEN regexp_matches(source_uri, '^s3[an]?://')
       THEN regexp_extract(source_uri, '^s3[an]?://([^/]*)', 1) ELSE 'not-supported' END AS bucket,
  CASE WHEN regexp_matches(source_uri, '^s3[an]?://')
       THEN regexp_extract(source_uri, '^s3[an]?://[^/]*/?(.*)$', 1) ELSE source_uri END AS filename,
  (TRY_CAST(event_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS completion_time,
  source_uri, line_no, arrived_at, mail, payload_keys
FROM (
  SELECT *,
    CASE WHEN list_contains(payload_keys, 'timestamp')
         THEN json_extract_string(payload, '$.timestamp') ELSE '' END AS event_time,
    CASE WHEN list_contains(payload_keys, 'complaintSubType')
           THEN coalesce(lower(json_extract_string(payload, '$.complaintSubType')), 'none')
         WHEN list_contains(payload_keys, 'bounceType')
           THEN coalesce(lower(json_extract_string(payload, '$.bounceType')), 'none')
         ELSE '' END AS event_type,
    CASE WHEN list_contains(payload_keys, 'complaintSubType')
           THEN coalesce(lower(json_extract_string(payload, '$.complaintFeedbackType')), 'none')
         WHEN list_contains(payload_keys, 'bounceType')
           THEN coalesce(lower(json_extract_string(payload, '$.bounceSubType')), 'none')
         ELSE '' END AS event_subclass,
    CASE WHEN list_contains(payload_keys, 'complaintSubType')
           THEN coalesce(nullif(json_extract(payload, '$.complainedRecipients')::VARCHAR, 'null'), '[]')
         WHEN list_contains(payload_keys, 'bounceType')
           THEN coalesce(nullif(json_extract(payload, '$.bouncedRecipients')::VARCHAR, 'null'), '[]')
         ELSE '[]' END AS event_recipients
  FROM (
    SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   THEN json_keys(payload) END AS payload_keys
    FROM payloads
    WHERE payload IS NOT NULL
  ) AS k
) AS f
