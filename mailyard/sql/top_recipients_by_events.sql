-- uses: distinct_raw, payloads[distinct_raw], conformed
WITH a AS (
  SELECT unnest(json_extract_string(event_data, '$.recipients[*]')) AS addr
  FROM conformed WHERE event_class = 'delivery' AND json_valid(event_data)
), c AS (
  SELECT lower(trim(addr)) AS recipient, count(*)::BIGINT AS deliveries FROM a GROUP BY lower(trim(addr))
)
SELECT rank::INT AS rank, recipient, deliveries FROM (
  SELECT *, row_number() OVER (ORDER BY deliveries DESC, recipient ASC NULLS LAST) AS rank FROM c
) AS r WHERE rank <= 20
