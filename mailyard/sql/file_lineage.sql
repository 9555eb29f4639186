SELECT source_uri, split_part(source_uri, ':', 1) AS scheme,
  CASE WHEN regexp_matches(source_uri, '^s3[an]?://')
       THEN regexp_extract(source_uri, '^s3[an]?://([^/]*)', 1) ELSE 'not-supported' END AS bucket,
  CASE WHEN regexp_matches(source_uri, '^s3[an]?://')
       THEN regexp_extract(source_uri, '^s3[an]?://[^/]*/?(.*)$', 1) ELSE source_uri END AS filename,
  count(*)::BIGINT AS "rows",
  regexp_matches(source_uri, '/(landing|inbox)/[^/]+/.+/[^/]+$') AS nested
FROM mail_events
GROUP BY source_uri
