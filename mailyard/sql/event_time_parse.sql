-- uses: payloads, conformed
SELECT source_uri, line_no, event_class, event_time, completion_time, send_time,
  coalesce(completion_time, send_time) AS effective_time,
  CASE WHEN completion_time IS NOT NULL THEN 'payload'
       WHEN send_time IS NOT NULL THEN 'envelope' END AS time_source
FROM (SELECT *, TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS send_time FROM conformed) AS c
