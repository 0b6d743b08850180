-- Per plan and month of end date (ends up to 2025-05-31): ended, renewed within 30 days, churn share.
WITH o AS (
  SELECT contract_id, member_id, subscription_type_id, end_date,
         lead(start_date) OVER (PARTITION BY member_id ORDER BY start_date, contract_id) AS next_start
  FROM contracts
)
SELECT o.subscription_type_id, s.title, CAST(date_trunc('month', o.end_date) AS DATE) AS month,
       count(*) AS ended,
       count(*) FILTER (WHERE coalesce(CAST(o.next_start - o.end_date AS INTEGER) <= 30, false)) AS renewed,
       1.0 - count(*) FILTER (WHERE coalesce(CAST(o.next_start - o.end_date AS INTEGER) <= 30, false)) / count(*) AS churn_share
FROM o LEFT JOIN subscription_types s ON s.subscription_type_id = o.subscription_type_id
WHERE o.end_date <= DATE '2025-05-31'
GROUP BY o.subscription_type_id, s.title, 3
