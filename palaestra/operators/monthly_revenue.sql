-- Completed revenue and count for every month with any payment.
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
       CAST(coalesce(sum(CASE WHEN lower(rtrim(status)) = 'completed' THEN amount END), 0) AS DECIMAL(20,2)) AS revenue,
       count(CASE WHEN lower(rtrim(status)) = 'completed' THEN 1 END) AS completed_payments
FROM payments
GROUP BY 1
