-- uses: payloads, conformed, journey
SELECT domain, count(*)::BIGINT AS messages, count_if(delivered > 0)::BIGINT AS delivered,
  count_if(bounced > 0)::BIGINT AS bounced, count_if(opened > 0)::BIGINT AS opened,
  count_if(clicked > 0)::BIGINT AS clicked
FROM (
  SELECT delivered, bounced, opened, clicked,
    unnest(list_distinct(list_transform(recipient, lambda a: lower(trim(regexp_extract(a, '[^@]*$', 0)))))) AS domain
  FROM journey WHERE message_id IS NOT NULL
) AS d
GROUP BY domain
