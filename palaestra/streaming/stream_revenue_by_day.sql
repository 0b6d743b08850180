-- Completed revenue and payment count per day.
SELECT CAST(payment_date AS DATE) AS day, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(*) AS payments
FROM payments WHERE lower(rtrim(status)) = 'completed' GROUP BY 1
