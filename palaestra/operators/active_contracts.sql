-- Contracts marked Active of live members, with plan, paid amount and seller.
SELECT c.contract_id,
       m.last_name || ' ' || m.first_name || ' ' || coalesce(m.middle_name, '') AS client_full_name,
       m.phone AS client_phone,
       s.title AS subscription_type,
       c.start_date, c.end_date,
       c.status AS contract_status,
       p.amount,
       e.last_name || ' ' || e.first_name AS employee_full_name
FROM contracts c
JOIN members m ON m.member_id = c.member_id
JOIN subscription_types s ON s.subscription_type_id = c.subscription_type_id
JOIN payments p ON p.payment_id = c.payment_id
JOIN employees e ON e.employee_id = c.employee_id
WHERE lower(rtrim(c.status)) = 'active' AND m.deleted_at IS NULL
