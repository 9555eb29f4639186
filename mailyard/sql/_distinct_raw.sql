-- The earliest-landed copy of every distinct event (equal apart from lineage columns).
SELECT * EXCLUDE (copy_rank) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY eventType, send, delivery, "open", click, bounce, complaint, reject, mail
    ORDER BY arrived_at, source_uri, line_no) AS copy_rank
  FROM mail_events
) AS r WHERE copy_rank = 1
