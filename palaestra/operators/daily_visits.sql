-- Visit log entered on 2025-06-30, newest first.
SELECT v.visit_id,
       m.last_name || ' ' || m.first_name AS client_full_name,
       v.check_in_time, v.check_out_time,
       date_diff('minute', v.check_in_time, coalesce(v.check_out_time, TIMESTAMP '2025-07-01 00:00:00')) AS duration_minutes,
       v.contract_id
FROM visits v
JOIN members m ON m.member_id = v.member_id
WHERE m.deleted_at IS NULL
  AND EXISTS (SELECT 1 FROM contracts c WHERE c.contract_id = v.contract_id)
  AND CAST(v.check_in_time AS DATE) = DATE '2025-06-30'
ORDER BY v.check_in_time DESC, v.visit_id
