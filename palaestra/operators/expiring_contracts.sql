-- Active contracts of live members ending 2025-06-20 to 2025-07-04, and whether a later one exists.
SELECT c.contract_id, c.member_id, c.end_date,
       CAST(c.end_date - DATE '2025-06-20' AS INTEGER) AS days_left,
       EXISTS (SELECT 1 FROM contracts o WHERE o.member_id = c.member_id
                AND lower(rtrim(o.status)) <> 'terminated' AND o.end_date > c.end_date) AS renewed
FROM contracts c JOIN members m ON m.member_id = c.member_id
WHERE lower(rtrim(c.status)) = 'active' AND m.deleted_at IS NULL
  AND c.end_date BETWEEN DATE '2025-06-20' AND DATE '2025-07-04'
