-- Violation counts per table and rule over all column, key, reference and check rules.
WITH v AS (
SELECT 'positions' AS table_name, position_id AS record_id, 'missing:position_id' AS rule FROM positions WHERE position_id IS NULL
UNION ALL
SELECT 'positions' AS table_name, position_id AS record_id, 'missing:title' AS rule FROM positions WHERE title IS NULL
UNION ALL
SELECT 'positions', position_id, 'too_long:title' FROM positions WHERE length(title) > 100
UNION ALL
SELECT 'positions' AS table_name, position_id AS record_id, 'missing:access_level' AS rule FROM positions WHERE access_level IS NULL
UNION ALL
SELECT 'subscription_types' AS table_name, subscription_type_id AS record_id, 'missing:subscription_type_id' AS rule FROM subscription_types WHERE subscription_type_id IS NULL
UNION ALL
SELECT 'subscription_types' AS table_name, subscription_type_id AS record_id, 'missing:title' AS rule FROM subscription_types WHERE title IS NULL
UNION ALL
SELECT 'subscription_types', subscription_type_id, 'too_long:title' FROM subscription_types WHERE length(title) > 100
UNION ALL
SELECT 'subscription_types' AS table_name, subscription_type_id AS record_id, 'missing:duration_days' AS rule FROM subscription_types WHERE duration_days IS NULL
UNION ALL
SELECT 'subscription_types' AS table_name, subscription_type_id AS record_id, 'missing:price' AS rule FROM subscription_types WHERE price IS NULL
UNION ALL
SELECT 'halls' AS table_name, hall_id AS record_id, 'missing:hall_id' AS rule FROM halls WHERE hall_id IS NULL
UNION ALL
SELECT 'halls' AS table_name, hall_id AS record_id, 'missing:title' AS rule FROM halls WHERE title IS NULL
UNION ALL
SELECT 'halls', hall_id, 'too_long:title' FROM halls WHERE length(title) > 100
UNION ALL
SELECT 'halls' AS table_name, hall_id AS record_id, 'missing:capacity' AS rule FROM halls WHERE capacity IS NULL
UNION ALL
SELECT 'halls', hall_id, 'too_long:description' FROM halls WHERE length(description) > 500
UNION ALL
SELECT 'employees' AS table_name, employee_id AS record_id, 'missing:employee_id' AS rule FROM employees WHERE employee_id IS NULL
UNION ALL
SELECT 'employees' AS table_name, employee_id AS record_id, 'missing:position_id' AS rule FROM employees WHERE position_id IS NULL
UNION ALL
SELECT 'employees' AS table_name, employee_id AS record_id, 'missing:last_name' AS rule FROM employees WHERE last_name IS NULL
UNION ALL
SELECT 'employees', employee_id, 'too_long:last_name' FROM employees WHERE length(last_name) > 100
UNION ALL
SELECT 'employees' AS table_name, employee_id AS record_id, 'missing:first_name' AS rule FROM employees WHERE first_name IS NULL
UNION ALL
SELECT 'employees', employee_id, 'too_long:first_name' FROM employees WHERE length(first_name) > 100
UNION ALL
SELECT 'employees', employee_id, 'too_long:middle_name' FROM employees WHERE length(middle_name) > 100
UNION ALL
SELECT 'employees' AS table_name, employee_id AS record_id, 'missing:login' AS rule FROM employees WHERE login IS NULL
UNION ALL
SELECT 'employees', employee_id, 'too_long:login' FROM employees WHERE length(login) > 50
UNION ALL
SELECT 'employees' AS table_name, employee_id AS record_id, 'missing:password_hash' AS rule FROM employees WHERE password_hash IS NULL
UNION ALL
SELECT 'employees', employee_id, 'too_long:password_hash' FROM employees WHERE octet_length(password_hash) > 64
UNION ALL
SELECT 'employees' AS table_name, employee_id AS record_id, 'missing:phone' AS rule FROM employees WHERE phone IS NULL
UNION ALL
SELECT 'employees', employee_id, 'too_long:phone' FROM employees WHERE length(phone) > 20
UNION ALL
SELECT 'members' AS table_name, member_id AS record_id, 'missing:member_id' AS rule FROM members WHERE member_id IS NULL
UNION ALL
SELECT 'members' AS table_name, member_id AS record_id, 'missing:last_name' AS rule FROM members WHERE last_name IS NULL
UNION ALL
SELECT 'members', member_id, 'too_long:last_name' FROM members WHERE length(last_name) > 100
UNION ALL
SELECT 'members' AS table_name, member_id AS record_id, 'missing:first_name' AS rule FROM members WHERE first_name IS NULL
UNION ALL
SELECT 'members', member_id, 'too_long:first_name' FROM members WHERE length(first_name) > 100
UNION ALL
SELECT 'members', member_id, 'too_long:middle_name' FROM members WHERE length(middle_name) > 100
UNION ALL
SELECT 'members' AS table_name, member_id AS record_id, 'missing:birth_date' AS rule FROM members WHERE birth_date IS NULL
UNION ALL
SELECT 'members' AS table_name, member_id AS record_id, 'missing:phone' AS rule FROM members WHERE phone IS NULL
UNION ALL
SELECT 'members', member_id, 'too_long:phone' FROM members WHERE length(phone) > 20
UNION ALL
SELECT 'members', member_id, 'too_long:email' FROM members WHERE length(email) > 100
UNION ALL
SELECT 'members' AS table_name, member_id AS record_id, 'missing:passport_data' AS rule FROM members WHERE passport_data IS NULL
UNION ALL
SELECT 'members', member_id, 'too_long:passport_data' FROM members WHERE length(passport_data) > 50
UNION ALL
SELECT 'payments' AS table_name, payment_id AS record_id, 'missing:payment_id' AS rule FROM payments WHERE payment_id IS NULL
UNION ALL
SELECT 'payments' AS table_name, payment_id AS record_id, 'missing:amount' AS rule FROM payments WHERE amount IS NULL
UNION ALL
SELECT 'payments' AS table_name, payment_id AS record_id, 'missing:payment_date' AS rule FROM payments WHERE payment_date IS NULL
UNION ALL
SELECT 'payments' AS table_name, payment_id AS record_id, 'missing:payment_type' AS rule FROM payments WHERE payment_type IS NULL
UNION ALL
SELECT 'payments', payment_id, 'too_long:payment_type' FROM payments WHERE length(payment_type) > 50
UNION ALL
SELECT 'payments' AS table_name, payment_id AS record_id, 'missing:status' AS rule FROM payments WHERE status IS NULL
UNION ALL
SELECT 'payments', payment_id, 'too_long:status' FROM payments WHERE length(status) > 20
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'missing:contract_id' AS rule FROM contracts WHERE contract_id IS NULL
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'missing:member_id' AS rule FROM contracts WHERE member_id IS NULL
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'missing:subscription_type_id' AS rule FROM contracts WHERE subscription_type_id IS NULL
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'missing:employee_id' AS rule FROM contracts WHERE employee_id IS NULL
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'missing:payment_id' AS rule FROM contracts WHERE payment_id IS NULL
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'missing:start_date' AS rule FROM contracts WHERE start_date IS NULL
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'missing:end_date' AS rule FROM contracts WHERE end_date IS NULL
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'missing:status' AS rule FROM contracts WHERE status IS NULL
UNION ALL
SELECT 'contracts', contract_id, 'too_long:status' FROM contracts WHERE length(status) > 20
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'missing:training_id' AS rule FROM training_schedule WHERE training_id IS NULL
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'missing:member_id' AS rule FROM training_schedule WHERE member_id IS NULL
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'missing:employee_id' AS rule FROM training_schedule WHERE employee_id IS NULL
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'missing:hall_id' AS rule FROM training_schedule WHERE hall_id IS NULL
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'missing:payment_id' AS rule FROM training_schedule WHERE payment_id IS NULL
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'missing:training_date_time' AS rule FROM training_schedule WHERE training_date_time IS NULL
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'missing:training_name' AS rule FROM training_schedule WHERE training_name IS NULL
UNION ALL
SELECT 'training_schedule', training_id, 'too_long:training_name' FROM training_schedule WHERE length(training_name) > 100
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'missing:status' AS rule FROM training_schedule WHERE status IS NULL
UNION ALL
SELECT 'training_schedule', training_id, 'too_long:status' FROM training_schedule WHERE length(status) > 20
UNION ALL
SELECT 'equipment' AS table_name, equipment_id AS record_id, 'missing:equipment_id' AS rule FROM equipment WHERE equipment_id IS NULL
UNION ALL
SELECT 'equipment' AS table_name, equipment_id AS record_id, 'missing:title' AS rule FROM equipment WHERE title IS NULL
UNION ALL
SELECT 'equipment', equipment_id, 'too_long:title' FROM equipment WHERE length(title) > 100
UNION ALL
SELECT 'equipment' AS table_name, equipment_id AS record_id, 'missing:type' AS rule FROM equipment WHERE type IS NULL
UNION ALL
SELECT 'equipment', equipment_id, 'too_long:type' FROM equipment WHERE length(type) > 50
UNION ALL
SELECT 'equipment' AS table_name, equipment_id AS record_id, 'missing:status' AS rule FROM equipment WHERE status IS NULL
UNION ALL
SELECT 'equipment', equipment_id, 'too_long:status' FROM equipment WHERE length(status) > 20
UNION ALL
SELECT 'equipment', equipment_id, 'too_long:description' FROM equipment WHERE length(description) > 500
UNION ALL
SELECT 'visits' AS table_name, visit_id AS record_id, 'missing:visit_id' AS rule FROM visits WHERE visit_id IS NULL
UNION ALL
SELECT 'visits' AS table_name, visit_id AS record_id, 'missing:contract_id' AS rule FROM visits WHERE contract_id IS NULL
UNION ALL
SELECT 'visits' AS table_name, visit_id AS record_id, 'missing:member_id' AS rule FROM visits WHERE member_id IS NULL
UNION ALL
SELECT 'visits' AS table_name, visit_id AS record_id, 'missing:check_in_time' AS rule FROM visits WHERE check_in_time IS NULL
UNION ALL
SELECT 'positions' AS table_name, position_id AS record_id, 'unique:position_id' AS rule FROM positions WHERE position_id IN (SELECT position_id FROM positions WHERE position_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'positions' AS table_name, position_id AS record_id, 'unique:title' AS rule FROM positions WHERE lower(rtrim(title)) IN (SELECT lower(rtrim(title)) FROM positions WHERE title IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'subscription_types' AS table_name, subscription_type_id AS record_id, 'unique:subscription_type_id' AS rule FROM subscription_types WHERE subscription_type_id IN (SELECT subscription_type_id FROM subscription_types WHERE subscription_type_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'subscription_types' AS table_name, subscription_type_id AS record_id, 'unique:title' AS rule FROM subscription_types WHERE lower(rtrim(title)) IN (SELECT lower(rtrim(title)) FROM subscription_types WHERE title IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'halls' AS table_name, hall_id AS record_id, 'unique:hall_id' AS rule FROM halls WHERE hall_id IN (SELECT hall_id FROM halls WHERE hall_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'halls' AS table_name, hall_id AS record_id, 'unique:title' AS rule FROM halls WHERE lower(rtrim(title)) IN (SELECT lower(rtrim(title)) FROM halls WHERE title IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'employees' AS table_name, employee_id AS record_id, 'unique:employee_id' AS rule FROM employees WHERE employee_id IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'employees' AS table_name, employee_id AS record_id, 'unique:login' AS rule FROM employees WHERE lower(rtrim(login)) IN (SELECT lower(rtrim(login)) FROM employees WHERE login IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'employees' AS table_name, employee_id AS record_id, 'unique:phone' AS rule FROM employees WHERE lower(rtrim(phone)) IN (SELECT lower(rtrim(phone)) FROM employees WHERE phone IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'members' AS table_name, member_id AS record_id, 'unique:member_id' AS rule FROM members WHERE member_id IN (SELECT member_id FROM members WHERE member_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'members' AS table_name, member_id AS record_id, 'unique:phone' AS rule FROM members WHERE lower(rtrim(phone)) IN (SELECT lower(rtrim(phone)) FROM members WHERE phone IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'members' AS table_name, member_id AS record_id, 'unique:passport_data' AS rule FROM members WHERE lower(rtrim(passport_data)) IN (SELECT lower(rtrim(passport_data)) FROM members WHERE passport_data IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'payments' AS table_name, payment_id AS record_id, 'unique:payment_id' AS rule FROM payments WHERE payment_id IN (SELECT payment_id FROM payments WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'unique:contract_id' AS rule FROM contracts WHERE contract_id IN (SELECT contract_id FROM contracts WHERE contract_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'unique:training_id' AS rule FROM training_schedule WHERE training_id IN (SELECT training_id FROM training_schedule WHERE training_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'equipment' AS table_name, equipment_id AS record_id, 'unique:equipment_id' AS rule FROM equipment WHERE equipment_id IN (SELECT equipment_id FROM equipment WHERE equipment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'visits' AS table_name, visit_id AS record_id, 'unique:visit_id' AS rule FROM visits WHERE visit_id IN (SELECT visit_id FROM visits WHERE visit_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'employees' AS table_name, employee_id AS record_id, 'fk:position_id' AS rule FROM employees x WHERE x.position_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM positions p WHERE p.position_id = x.position_id)
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'fk:member_id' AS rule FROM contracts x WHERE x.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members p WHERE p.member_id = x.member_id)
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'fk:subscription_type_id' AS rule FROM contracts x WHERE x.subscription_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscription_types p WHERE p.subscription_type_id = x.subscription_type_id)
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'fk:employee_id' AS rule FROM contracts x WHERE x.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = x.employee_id)
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'fk:payment_id' AS rule FROM contracts x WHERE x.payment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.payment_id = x.payment_id)
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'fk:member_id' AS rule FROM training_schedule x WHERE x.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members p WHERE p.member_id = x.member_id)
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'fk:employee_id' AS rule FROM training_schedule x WHERE x.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = x.employee_id)
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'fk:hall_id' AS rule FROM training_schedule x WHERE x.hall_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM halls p WHERE p.hall_id = x.hall_id)
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'fk:payment_id' AS rule FROM training_schedule x WHERE x.payment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.payment_id = x.payment_id)
UNION ALL
SELECT 'visits' AS table_name, visit_id AS record_id, 'fk:contract_id' AS rule FROM visits x WHERE x.contract_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contracts p WHERE p.contract_id = x.contract_id)
UNION ALL
SELECT 'visits' AS table_name, visit_id AS record_id, 'fk:member_id' AS rule FROM visits x WHERE x.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members p WHERE p.member_id = x.member_id)
UNION ALL
SELECT 'positions' AS table_name, position_id AS record_id, 'access_level_range' AS rule FROM positions WHERE NOT coalesce(access_level BETWEEN 1 AND 5, true)
UNION ALL
SELECT 'members' AS table_name, member_id AS record_id, 'birth_date_past' AS rule FROM members WHERE NOT coalesce(CAST(birth_date AS TIMESTAMP) < TIMESTAMP '2025-07-01 00:00:00', true)
UNION ALL
SELECT 'subscription_types' AS table_name, subscription_type_id AS record_id, 'duration_positive' AS rule FROM subscription_types WHERE NOT coalesce(duration_days > 0, true)
UNION ALL
SELECT 'subscription_types' AS table_name, subscription_type_id AS record_id, 'price_non_negative' AS rule FROM subscription_types WHERE NOT coalesce(price >= 0, true)
UNION ALL
SELECT 'payments' AS table_name, payment_id AS record_id, 'amount_non_negative' AS rule FROM payments WHERE NOT coalesce(amount >= 0, true)
UNION ALL
SELECT 'payments' AS table_name, payment_id AS record_id, 'payment_type_allowed' AS rule FROM payments WHERE NOT coalesce(lower(rtrim(payment_type)) IN ('cash', 'cashless', 'card', 'online'), true)
UNION ALL
SELECT 'payments' AS table_name, payment_id AS record_id, 'payment_status_allowed' AS rule FROM payments WHERE NOT coalesce(lower(rtrim(status)) IN ('completed', 'pending', 'cancelled'), true)
UNION ALL
SELECT 'halls' AS table_name, hall_id AS record_id, 'capacity_positive' AS rule FROM halls WHERE NOT coalesce(capacity > 0, true)
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'contract_dates' AS rule FROM contracts WHERE NOT coalesce(end_date >= start_date, true)
UNION ALL
SELECT 'contracts' AS table_name, contract_id AS record_id, 'contract_status_allowed' AS rule FROM contracts WHERE NOT coalesce(lower(rtrim(status)) IN ('active', 'completed', 'terminated', 'suspended'), true)
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'training_overdue' AS rule FROM training_schedule WHERE NOT coalesce(training_date_time > TIMESTAMP '2025-07-01 00:00:00' OR lower(rtrim(status)) IN ('completed', 'cancelled'), true)
UNION ALL
SELECT 'training_schedule' AS table_name, training_id AS record_id, 'training_status_allowed' AS rule FROM training_schedule WHERE NOT coalesce(lower(rtrim(status)) IN ('scheduled', 'completed', 'cancelled', 'rescheduled'), true)
UNION ALL
SELECT 'equipment' AS table_name, equipment_id AS record_id, 'equipment_type_allowed' AS rule FROM equipment WHERE NOT coalesce(lower(rtrim(type)) IN ('machine', 'sportsequipment', 'furniture', 'other'), true)
UNION ALL
SELECT 'equipment' AS table_name, equipment_id AS record_id, 'equipment_status_allowed' AS rule FROM equipment WHERE NOT coalesce(lower(rtrim(status)) IN ('inuse', 'underrepair', 'writtenoff', 'instock'), true)
), sizes AS (
SELECT 'positions' AS table_name, count(*) AS table_rows FROM positions
UNION ALL
SELECT 'subscription_types' AS table_name, count(*) AS table_rows FROM subscription_types
UNION ALL
SELECT 'halls' AS table_name, count(*) AS table_rows FROM halls
UNION ALL
SELECT 'employees' AS table_name, count(*) AS table_rows FROM employees
UNION ALL
SELECT 'members' AS table_name, count(*) AS table_rows FROM members
UNION ALL
SELECT 'payments' AS table_name, count(*) AS table_rows FROM payments
UNION ALL
SELECT 'contracts' AS table_name, count(*) AS table_rows FROM contracts
UNION ALL
SELECT 'training_schedule' AS table_name, count(*) AS table_rows FROM training_schedule
UNION ALL
SELECT 'equipment' AS table_name, count(*) AS table_rows FROM equipment
UNION ALL
SELECT 'visits' AS table_name, count(*) AS table_rows FROM visits
)
SELECT v.table_name, v.rule, count(*) AS violations, any_value(s.table_rows) AS table_rows
FROM v JOIN sizes s ON s.table_name = v.table_name
GROUP BY v.table_name, v.rule
