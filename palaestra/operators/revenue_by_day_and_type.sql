-- Completed revenue per day and canonical payment type.
SELECT CAST(payment_date AS DATE) AS day,
       CASE lower(rtrim(payment_type)) WHEN 'cash' THEN 'Cash' WHEN 'cashless' THEN 'Cashless'
         WHEN 'card' THEN 'Card' WHEN 'online' THEN 'Online' ELSE payment_type END AS payment_type,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
       count(*) AS payments
FROM payments
WHERE lower(rtrim(status)) = 'completed'
GROUP BY 1, 2
