-- uses: payloads, conformed
SELECT message_id, fd AS first_delivery, fo AS first_open, floor((epoch_us(fo) - epoch_us(fd)) / 1000.0) / 1000.0 AS seconds
FROM (
  SELECT message_id,
    min(CASE WHEN event_class = 'delivery' THEN completion_time END) AS fd,
    min(CASE WHEN event_class = 'open' THEN completion_time END) AS fo
  FROM conformed WHERE message_id IS NOT NULL AND completion_time IS NOT NULL
  GROUP BY message_id
) AS m
WHERE fd IS NOT NULL AND fo IS NOT NULL
