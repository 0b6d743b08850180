-- Completed payments on days 2025-01-01 to 2025-06-30.
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue
FROM payments
WHERE lower(rtrim(status)) = 'completed'
  AND CAST(payment_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
