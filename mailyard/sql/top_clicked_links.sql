-- uses: distinct_raw, payloads[distinct_raw], conformed
WITH c AS (
  SELECT (list_filter(mail.tags, lambda e: e.name = 'campaign')[1])."values"[1] AS campaign,
    split_part(json_extract_string(event_data, '$.link'), '?', 1) AS link
  FROM conformed WHERE event_class = 'click' AND json_valid(event_data)
), k AS (
  SELECT campaign, link, count(*)::BIGINT AS clicks FROM c WHERE link IS NOT NULL GROUP BY campaign, link
), r AS (
  SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY clicks DESC, link ASC) AS rank FROM k
)
SELECT campaign, rank::INT AS rank, link, clicks FROM r WHERE rank <= 5
