-- uses: payloads, conformed
WITH r AS (
  SELECT event_class, CAST(date_trunc('week', completion_time) AS DATE) AS week,
    unnest(list_distinct(list_transform("to", lambda a: lower(trim(a))))) AS addr
  FROM conformed WHERE event_class IN ('delivery', 'open') AND completion_time IS NOT NULL
), co AS (
  SELECT addr, min(week) AS cohort_week FROM r WHERE event_class = 'delivery' GROUP BY addr
), sz AS (
  SELECT cohort_week, count(*)::BIGINT AS cohort_size FROM co GROUP BY cohort_week
), op AS (
  SELECT DISTINCT addr, week FROM r WHERE event_class = 'open'
), ac AS (
  SELECT co.cohort_week, ((op.week - co.cohort_week) // 7)::INT AS weeks_since, count(*)::BIGINT AS active
  FROM op JOIN co ON op.addr = co.addr WHERE op.week >= co.cohort_week
  GROUP BY co.cohort_week, (op.week - co.cohort_week) // 7
)
SELECT ac.cohort_week, ac.weeks_since, sz.cohort_size, ac.active
FROM ac JOIN sz ON ac.cohort_week = sz.cohort_week
