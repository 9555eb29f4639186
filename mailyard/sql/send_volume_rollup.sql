-- uses: payloads, conformed
SELECT CASE grouping(account, event_class) WHEN 0 THEN 'account_class' WHEN 1 THEN 'account'
            WHEN 2 THEN 'class' ELSE 'all' END AS level,
  account, event_class, count(*)::BIGINT AS events
FROM conformed GROUP BY CUBE (account, event_class)
