WITH e AS (
  SELECT lower(eventType) AS event_class, count(*) AS n,
    count(DISTINCT source_uri || ':' || line_no) AS positions,
    count(DISTINCT source_uri) AS files
  FROM mail_events
  GROUP BY eventType, send, delivery, "open", click, bounce, complaint, reject, mail
)
SELECT event_class, sum(n)::BIGINT AS "rows", count(*)::BIGINT AS events,
  (sum(n) - sum(positions))::BIGINT AS exact_repeats, count_if(files > 1)::BIGINT AS redelivered
FROM e GROUP BY event_class
