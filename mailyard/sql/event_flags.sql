-- uses: payloads, conformed
SELECT message_id, "to" AS recipient,
  coalesce(completion_time, TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS completion_time,
  (event_class = 'reject')::INT AS rejected,
  (event_class = 'send')::INT AS sent,
  (event_class = 'delivery')::INT AS delivered,
  (event_class = 'bounce')::INT AS bounced,
  (event_class = 'open')::INT AS opened,
  (event_class = 'complaint')::INT AS complained,
  (event_class = 'click')::INT AS clicked
FROM conformed
