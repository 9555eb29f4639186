-- uses: payloads
WITH p AS (
  SELECT *,
    event_class IN ('send', 'delivery', 'open', 'click', 'bounce', 'complaint', 'reject') AS known,
    coalesce(send, delivery, "open", click, bounce, complaint, reject) IS NOT NULL AS any_slot,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_keys(payload) END AS k
  FROM payloads
), q AS (
  SELECT *,
    coalesce(known AND event_class IN ('delivery', 'open', 'click', 'bounce', 'complaint')
             AND payload IS NOT NULL, false) AS timed,
    coalesce(list_contains(k, 'timestamp'), false) AS has_ts,
    CASE WHEN k IS NOT NULL THEN json_extract_string(payload, '$.timestamp') END AS ts
  FROM p
), c AS (
  SELECT
    count_if(eventType IS NULL)::BIGINT AS type_null,
    count_if(eventType IS NOT NULL AND NOT known)::BIGINT AS type_unknown,
    count_if(known AND eventType NOT IN ('Send', 'Delivery', 'Open', 'Click', 'Bounce', 'Complaint', 'Reject'))::BIGINT AS type_case,
    count_if(NOT any_slot)::BIGINT AS payload_missing,
    count_if(known AND any_slot AND payload IS NULL)::BIGINT AS payload_wrong_slot,
    count_if(mail.messageId IS NULL)::BIGINT AS message_id_null,
    count_if(timed AND NOT has_ts)::BIGINT AS time_absent,
    count_if(timed AND has_ts AND ts IS NULL)::BIGINT AS time_null,
    count_if(timed AND ts IS NOT NULL AND NOT (
      regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$')
      AND TRY_CAST(ts AS TIMESTAMPTZ) IS NOT NULL))::BIGINT AS time_junk,
    count_if(event_class = 'bounce' AND payload IS NOT NULL AND coalesce(list_contains(k, 'bounceType'), false)
             AND NOT coalesce(list_contains(k, 'bounceSubType'), false))::BIGINT AS subtype_absent
  FROM q
)
SELECT "rule", "rows" FROM (
  UNPIVOT c ON type_null, type_unknown, type_case, payload_missing, payload_wrong_slot,
    message_id_null, time_absent, time_null, time_junk, subtype_absent
  INTO NAME "rule" VALUE "rows"
) AS u
