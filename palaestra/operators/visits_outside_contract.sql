-- Visits whose contract is missing, someone else's, or outside its term.
SELECT v.visit_id, 'missing_contract' AS issue FROM visits v
WHERE NOT EXISTS (SELECT 1 FROM contracts c WHERE c.contract_id = v.contract_id)
UNION ALL
SELECT v.visit_id, 'other_member' FROM visits v JOIN contracts c ON c.contract_id = v.contract_id
WHERE c.member_id IS DISTINCT FROM v.member_id
UNION ALL
SELECT v.visit_id, 'before_start' FROM visits v JOIN contracts c ON c.contract_id = v.contract_id
WHERE CAST(v.check_in_time AS DATE) < c.start_date
UNION ALL
SELECT v.visit_id, 'after_end' FROM visits v JOIN contracts c ON c.contract_id = v.contract_id
WHERE CAST(v.check_in_time AS DATE) > c.end_date
