-- Rows read and written per table: every row is kept, repeats included.
SELECT 'positions' AS table_name, count(*) AS row_count FROM positions
UNION ALL SELECT 'subscription_types', count(*) FROM subscription_types
UNION ALL SELECT 'halls', count(*) FROM halls
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'members', count(*) FROM members
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'contracts', count(*) FROM contracts
UNION ALL SELECT 'training_schedule', count(*) FROM training_schedule
UNION ALL SELECT 'equipment', count(*) FROM equipment
UNION ALL SELECT 'visits', count(*) FROM visits
UNION ALL SELECT 'gate_events', count(*) FROM gate_events
UNION ALL SELECT 'service_requests', count(*) FROM service_requests
