-- uses: payloads, conformed
SELECT account,
  count_if(event_class = 'send')::BIGINT AS "send", count_if(event_class = 'delivery')::BIGINT AS delivery,
  count_if(event_class = 'open')::BIGINT AS "open", count_if(event_class = 'click')::BIGINT AS click,
  count_if(event_class = 'bounce')::BIGINT AS bounce, count_if(event_class = 'complaint')::BIGINT AS complaint,
  count_if(event_class = 'reject')::BIGINT AS reject, count(*)::BIGINT AS total
FROM conformed GROUP BY account
