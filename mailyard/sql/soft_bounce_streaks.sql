-- uses: distinct_raw, payloads[distinct_raw], conformed
WITH e AS (
  SELECT completion_time AS t, event_class, source_uri, line_no,
    coalesce(event_class = 'bounce' AND lower(json_extract_string(event_data, '$.bounceType')) = 'transient',
             false) AS soft,
    CASE WHEN event_class = 'delivery' THEN json_extract_string(event_data, '$.recipients[*]')
         ELSE json_extract_string(event_data, '$.bouncedRecipients[*].emailAddress') END AS addrs
  FROM conformed
  WHERE completion_time IS NOT NULL AND event_class IN ('delivery', 'bounce') AND json_valid(event_data)
), x AS (
  SELECT t, event_class, source_uri, line_no, soft,
    unnest(list_distinct(list_transform(addrs, lambda a: lower(trim(a))))) AS recipient
  FROM e
), s AS (
  SELECT *, sum(CASE WHEN soft THEN 0 ELSE 1 END) OVER (
      PARTITION BY recipient
      ORDER BY t, CASE WHEN event_class = 'delivery' THEN 0 ELSE 1 END, source_uri, line_no
      ROWS UNBOUNDED PRECEDING) AS grp
  FROM x WHERE recipient IS NOT NULL
), runs AS (
  SELECT recipient, grp, count(*) AS len, max(t) AS e FROM s WHERE soft GROUP BY recipient, grp
)
SELECT recipient, len::BIGINT AS longest, e AS streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY recipient ORDER BY len DESC, e DESC) AS rn FROM runs
) AS b
WHERE rn = 1 AND len >= 2
