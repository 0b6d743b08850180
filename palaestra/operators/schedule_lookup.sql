-- Sessions of trainer 4 on 2025-03-12, oldest first.
SELECT t.training_id,
       m.last_name || ' ' || m.first_name AS client_full_name,
       m.phone AS client_phone,
       t.training_name, t.training_date_time,
       h.title AS hall,
       e.last_name || ' ' || e.first_name AS trainer_full_name,
       t.status
FROM training_schedule t
JOIN members m ON m.member_id = t.member_id
JOIN halls h ON h.hall_id = t.hall_id
JOIN employees e ON e.employee_id = t.employee_id
WHERE m.deleted_at IS NULL AND t.employee_id = 4 AND CAST(t.training_date_time AS DATE) = DATE '2025-03-12'
ORDER BY t.training_date_time, t.training_id
