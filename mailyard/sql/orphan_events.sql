-- uses: payloads, conformed
SELECT message_id, max(account) AS account, count(*)::BIGINT AS events,
  min(t) AS first_time, max(t) AS last_time
FROM (
  SELECT message_id, account,
    coalesce(completion_time, TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS t
  FROM conformed WHERE message_id IS NOT NULL
) AS c
WHERE NOT EXISTS (SELECT 1 FROM send_requests AS r WHERE r.message_id = c.message_id)
GROUP BY message_id
