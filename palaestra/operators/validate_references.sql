-- Child rows whose foreign key names no parent row.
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
