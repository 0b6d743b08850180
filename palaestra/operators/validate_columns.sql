-- Nulls in required columns and values over their length limits.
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
