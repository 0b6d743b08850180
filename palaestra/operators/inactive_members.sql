-- Live members with a running Active contract and no visit in the 30 days before 2025-07-01.
SELECT m.member_id,
       (SELECT max(v.check_in_time) FROM visits v
         WHERE v.member_id = m.member_id AND v.check_in_time < TIMESTAMP '2025-07-01 00:00:00') AS last_visit_at
FROM members m
WHERE m.deleted_at IS NULL
  AND EXISTS (SELECT 1 FROM contracts c WHERE c.member_id = m.member_id
               AND lower(rtrim(c.status)) = 'active'
               AND c.start_date <= DATE '2025-07-01' AND c.end_date >= DATE '2025-07-01')
  AND NOT EXISTS (SELECT 1 FROM visits v WHERE v.member_id = m.member_id
               AND v.check_in_time >= TIMESTAMP '2025-06-01 00:00:00'
               AND v.check_in_time < TIMESTAMP '2025-07-01 00:00:00')
