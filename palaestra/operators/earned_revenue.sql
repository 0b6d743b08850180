WITH owner AS (
    SELECT payment_id, min(contract_id) AS contract_id FROM contracts GROUP BY payment_id
),
paid AS (
    SELECT p.amount, date_trunc('month', p.payment_date)::DATE AS paid_in,
           c.start_date, greatest(c.start_date, c.end_date) AS end_date
    FROM owner o
    JOIN contracts c ON c.contract_id = o.contract_id
    JOIN payments p ON p.payment_id = o.payment_id
    WHERE lower(rtrim(p.status)) = 'completed'
),
months AS (
    SELECT unnest(generate_series(
        least(min(paid_in), min(date_trunc('month', start_date))),
        greatest(max(paid_in), max(date_trunc('month', end_date))),
        INTERVAL 1 MONTH))::DATE AS month
    FROM paid
),
-- What each payment has earned by the end of each month.
earned AS (
    SELECT m.month,
           sum(round(p.amount::DECIMAL(24, 2)
               * least(greatest(date_diff('day', p.start_date, (m.month + INTERVAL 1 MONTH)::DATE), 0),
                       date_diff('day', p.start_date, p.end_date) + 1)
               / (date_diff('day', p.start_date, p.end_date) + 1), 2)::DECIMAL(20, 2)) AS so_far
    FROM months m CROSS JOIN paid p
    GROUP BY m.month
),
received AS (
    SELECT paid_in AS month, sum(amount) AS received FROM paid GROUP BY paid_in
)
SELECT e.month,
       coalesce(r.received, 0)::DECIMAL(20, 2) AS received,
       (e.so_far - coalesce(lag(e.so_far) OVER (ORDER BY e.month), 0))::DECIMAL(20, 2) AS earned,
       (sum(coalesce(r.received, 0)) OVER (ORDER BY e.month) - e.so_far)::DECIMAL(20, 2) AS deferred
FROM earned e LEFT JOIN received r ON r.month = e.month
