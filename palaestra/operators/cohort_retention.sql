-- Monthly retention by cohort of first contract month, through 2025-06.
WITH c AS (SELECT * FROM contracts WHERE end_date >= start_date),
cohort AS (SELECT member_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort_month FROM c GROUP BY member_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month),
grid AS (
  SELECT s.cohort_month, s.cohort_size, CAST(m AS DATE) AS month
  FROM sizes s, unnest(generate_series(CAST(s.cohort_month AS TIMESTAMP), TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) t(m)
  WHERE s.cohort_month <= DATE '2025-06-01'
),
held AS (
  SELECT DISTINCT g.cohort_month, g.month, c.member_id
  FROM grid g JOIN cohort k ON k.cohort_month = g.cohort_month
  JOIN c ON c.member_id = k.member_id
   AND c.start_date <= CAST(g.month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
   AND c.end_date >= g.month
)
SELECT g.cohort_month,
       CAST(datediff('month', g.cohort_month, g.month) AS INTEGER) AS month_offset,
       g.cohort_size,
       count(h.member_id) AS retained,
       count(h.member_id) / g.cohort_size AS share
FROM grid g LEFT JOIN held h ON h.cohort_month = g.cohort_month AND h.month = g.month
GROUP BY g.cohort_month, g.month, g.cohort_size
