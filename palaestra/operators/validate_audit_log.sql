WITH log AS (
    SELECT *, lower(rtrim(operation_type)) AS op, lower(rtrim(table_name)) AS about FROM system_log
),
deleted AS (
    SELECT DISTINCT record_id FROM log WHERE op = 'delete' AND about = 'contracts'
),
inserts AS (
    SELECT about, record_id, count(*) AS n FROM log WHERE op = 'insert' GROUP BY ALL
)
SELECT 'system_log' AS table_name, log_id AS record_id, 'fk:employee_id' AS rule
FROM log l WHERE employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = l.employee_id)
UNION ALL
SELECT 'system_log', log_id, 'actor_deleted'
FROM log l JOIN employees e USING (employee_id) WHERE l.operation_time > e.deleted_at
UNION ALL
SELECT 'system_log', log_id, 'operation_type_allowed'
FROM log WHERE op NOT IN ('insert', 'update', 'delete', 'select', 'login', 'logout')
UNION ALL
SELECT 'system_log', log_id, 'too_long:operation_type' FROM log WHERE length(operation_type) > 50
UNION ALL
SELECT 'system_log', log_id, 'too_long:table_name' FROM log WHERE length(table_name) > 100
UNION ALL
SELECT 'system_log', log_id, 'too_long:description' FROM log WHERE length(description) > 500
UNION ALL
SELECT 'system_log', log_id, 'fk:record_id'
FROM log l
WHERE record_id IS NOT NULL AND (
    (about = 'clients' AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = l.record_id))
    OR (about = 'contracts' AND NOT EXISTS (SELECT 1 FROM contracts c WHERE c.contract_id = l.record_id)
        AND NOT EXISTS (SELECT 1 FROM deleted d WHERE d.record_id = l.record_id))
    OR (about = 'trainingschedule' AND NOT EXISTS (SELECT 1 FROM training_schedule t WHERE t.training_id = l.record_id))
    OR (about = 'employees' AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = l.record_id)))
UNION ALL
SELECT 'members', member_id, 'unlogged' FROM members m
WHERE coalesce((SELECT n FROM inserts i WHERE i.about = 'clients' AND i.record_id = m.member_id), 0) < 1
UNION ALL
SELECT 'contracts', contract_id, 'unlogged' FROM contracts c
WHERE coalesce((SELECT n FROM inserts i WHERE i.about = 'contracts' AND i.record_id = c.contract_id), 0) < 2
UNION ALL
SELECT 'training_schedule', training_id, 'unlogged' FROM training_schedule t
WHERE coalesce((SELECT n FROM inserts i WHERE i.about = 'trainingschedule' AND i.record_id = t.training_id), 0) < 1
