-- uses: payloads, conformed
WITH r AS (
  SELECT account, completion_time, event_class = 'complaint' AS is_c,
    CASE WHEN event_class = 'complaint' THEN json_extract(event_data, '$.complainedRecipients')
         WHEN event_class = 'bounce' AND lower(json_extract_string(event_data, '$.bounceType')) = 'permanent'
           THEN json_extract(event_data, '$.bouncedRecipients') END AS listed
  FROM conformed WHERE json_valid(event_data)
), a AS (
  SELECT account, completion_time, is_c, lower(trim(json_extract_string(e, '$.emailAddress'))) AS recipient
  FROM (SELECT *, unnest(json_extract(listed, '$[*]')) AS e FROM r WHERE listed IS NOT NULL) AS x
)
SELECT recipient,
  CASE WHEN bool_or(is_c) AND bool_or(NOT is_c) THEN 'both' WHEN bool_or(is_c) THEN 'complaint'
       ELSE 'bounce' END AS reason,
  min(completion_time) AS first_time, count(DISTINCT account)::BIGINT AS accounts
FROM a WHERE recipient IS NOT NULL AND recipient <> ''
GROUP BY recipient
