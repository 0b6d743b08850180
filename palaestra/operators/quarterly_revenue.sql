-- Completed revenue per calendar quarter that has any payment.
WITH q AS (
  SELECT DISTINCT CAST(date_trunc('quarter', payment_date) AS DATE) AS quarter_start FROM payments
)
SELECT q.quarter_start,
       CAST(q.quarter_start + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
       CAST(coalesce(sum(p.amount) FILTER (WHERE lower(rtrim(p.status)) = 'completed'), 0) AS DECIMAL(20,2)) AS revenue
FROM q LEFT JOIN payments p ON CAST(date_trunc('quarter', p.payment_date) AS DATE) = q.quarter_start
GROUP BY q.quarter_start
