-- uses: payloads
SELECT source_uri, line_no, eventType AS event_type,
  list_filter([
    CASE WHEN send IS NOT NULL THEN 'send' END, CASE WHEN delivery IS NOT NULL THEN 'delivery' END,
    CASE WHEN "open" IS NOT NULL THEN 'open' END, CASE WHEN click IS NOT NULL THEN 'click' END,
    CASE WHEN bounce IS NOT NULL THEN 'bounce' END, CASE WHEN complaint IS NOT NULL THEN 'complaint' END,
    CASE WHEN reject IS NOT NULL THEN 'reject' END], lambda x: x IS NOT NULL) AS filled_slots
FROM payloads
WHERE event_class IN ('send', 'delivery', 'open', 'click', 'bounce', 'complaint', 'reject')
  AND payload IS NULL
