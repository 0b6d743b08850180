-- Requests whose payload is no JSON object, or whose method names no service.
WITH r AS (SELECT DISTINCT ON (seq) * FROM service_requests ORDER BY seq)
SELECT seq, method,
       CASE WHEN NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) THEN 'malformed_payload'
            ELSE 'unknown_method' END AS reason
FROM r
WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
   OR lower(trim(method)) NOT IN ('register_member', 'create_contract', 'book_training', 'set_equipment_status',
      'update_member', 'delete_member', 'delete_employee', 'set_contract_status', 'delete_contract', 'login')
   OR method IS NULL
