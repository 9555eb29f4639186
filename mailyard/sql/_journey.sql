-- One row per message: greatest recipients, latest effective time, counts per class.
SELECT message_id,
  max("to") AS recipient,
  max(coalesce(completion_time, TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC')) AS completion_time,
  count_if(event_class = 'reject')::BIGINT AS rejected,
  count_if(event_class = 'send')::BIGINT AS sent,
  count_if(event_class = 'delivery')::BIGINT AS delivered,
  count_if(event_class = 'bounce')::BIGINT AS bounced,
  count_if(event_class = 'open')::BIGINT AS opened,
  count_if(event_class = 'click')::BIGINT AS clicked,
  count_if(event_class = 'complaint')::BIGINT AS complained
FROM conformed
GROUP BY message_id
