-- Landed events with their lower-cased class and the payload in that class's slot.
SELECT *,
  lower(eventType) AS event_class,
  CASE lower(eventType)
    WHEN 'send' THEN send WHEN 'delivery' THEN delivery WHEN 'open' THEN "open"
    WHEN 'click' THEN click WHEN 'bounce' THEN bounce WHEN 'complaint' THEN complaint
    WHEN 'reject' THEN reject END AS payload
FROM {source}
