-- Range, domain and cross-column rules as of 2025-07-01; unknown results pass.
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
