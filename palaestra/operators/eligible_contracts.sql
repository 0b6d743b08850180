-- Per member, the lowest Active contract ending on or after 2025-07-01.
SELECT m.member_id, e.contract_id
FROM members m
LEFT JOIN (
  SELECT member_id, min(contract_id) AS contract_id
  FROM contracts
  WHERE lower(rtrim(status)) = 'active' AND end_date >= DATE '2025-07-01'
  GROUP BY member_id
) e ON e.member_id = m.member_id
