-- Per plan, payment month and canonical payment type: completed contract money and its share of the plan-month total.
WITH g AS (
  SELECT c.subscription_type_id,
         CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
         CASE lower(rtrim(p.payment_type)) WHEN 'cash' THEN 'Cash' WHEN 'cashless' THEN 'Cashless'
           WHEN 'card' THEN 'Card' WHEN 'online' THEN 'Online' ELSE p.payment_type END AS payment_type,
         count(*) AS contracts,
         CAST(sum(p.amount) AS DECIMAL(20,2)) AS amount
  FROM contracts c JOIN payments p ON p.payment_id = c.payment_id
  WHERE lower(rtrim(p.status)) = 'completed'
  GROUP BY 1, 2, 3
), s AS (
  SELECT *, CASE WHEN sum(amount) OVER (PARTITION BY subscription_type_id, month) <> 0
                 THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY subscription_type_id, month) AS DOUBLE)
            END AS share
  FROM g
)
SELECT s.subscription_type_id, t.title, s.month, s.payment_type, s.contracts, s.amount, s.share
FROM s LEFT JOIN subscription_types t ON t.subscription_type_id = s.subscription_type_id
