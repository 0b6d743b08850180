-- Paid amount against list price for contracts whose plan and payment exist.
SELECT c.contract_id, c.subscription_type_id, s.price AS list_price, p.amount,
       CAST(s.price - p.amount AS DECIMAL(11,2)) AS discount,
       CASE WHEN s.price <> 0 THEN CAST(s.price - p.amount AS DOUBLE) / CAST(s.price AS DOUBLE) END AS discount_share
FROM contracts c
JOIN subscription_types s ON s.subscription_type_id = c.subscription_type_id
JOIN payments p ON p.payment_id = c.payment_id
