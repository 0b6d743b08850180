-- Rows sharing a primary or unique key value with another row of their table.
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
