-- uses: payloads, conformed, journey
SELECT addr AS recipient, count(*)::BIGINT AS messages, count_if(delivered > 0)::BIGINT AS delivered,
  count_if(opened > 0)::BIGINT AS opened, count_if(clicked > 0)::BIGINT AS clicked,
  sum(opened)::BIGINT AS opens, sum(clicked)::BIGINT AS clicks, max(completion_time) AS last_activity
FROM (
  SELECT delivered, opened, clicked, completion_time,
    unnest(list_distinct(list_transform(recipient, lambda a: lower(trim(a))))) AS addr
  FROM journey WHERE message_id IS NOT NULL
) AS x
GROUP BY addr
