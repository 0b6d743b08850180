-- Contracts sold and money taken per seller and month of start_date.
SELECT c.employee_id, CAST(date_trunc('month', c.start_date) AS DATE) AS month,
       count(*) AS contracts,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(20,2)) AS amount,
       CAST(coalesce(sum(CASE WHEN lower(rtrim(p.status)) = 'completed' THEN p.amount END), 0) AS DECIMAL(20,2)) AS completed_amount
FROM contracts c
LEFT JOIN payments p ON p.payment_id = c.payment_id
GROUP BY 1, 2
