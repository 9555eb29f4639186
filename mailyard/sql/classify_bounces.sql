-- uses: payloads, conformed
WITH r AS (
  SELECT * FROM conformed WHERE event_class = 'bounce'
), ev AS (
  SELECT account, event_type, event_subclass, count(*)::BIGINT AS events
  FROM r GROUP BY account, event_type, event_subclass
), rc AS (
  SELECT account, event_type, event_subclass,
    count(DISTINCT lower(json_extract_string(e, '$.emailAddress')))::BIGINT AS recipients
  FROM (SELECT account, event_type, event_subclass, unnest(json_extract(event_recipients, '$[*]')) AS e
        FROM r) AS x
  GROUP BY account, event_type, event_subclass
)
SELECT ev.account, ev.event_type, ev.event_subclass, ev.events, coalesce(rc.recipients, 0)::BIGINT AS recipients
FROM ev LEFT JOIN rc ON ev.account IS NOT DISTINCT FROM rc.account
  AND ev.event_type = rc.event_type AND ev.event_subclass = rc.event_subclass
