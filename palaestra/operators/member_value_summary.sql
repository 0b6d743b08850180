-- Per member: contracts, sessions, completed money paid and contract span.
WITH named AS (
  SELECT DISTINCT member_id, payment_id FROM (
    SELECT member_id, payment_id FROM contracts
    UNION ALL
    SELECT member_id, payment_id FROM training_schedule
  ) WHERE member_id IS NOT NULL AND payment_id IS NOT NULL
),
paid AS (
  SELECT n.member_id, sum(p.amount) AS paid
  FROM named n JOIN payments p ON p.payment_id = n.payment_id
  WHERE lower(rtrim(p.status)) = 'completed'
  GROUP BY n.member_id
),
c AS (SELECT member_id, count(*) AS contracts, min(start_date) AS first_start, max(end_date) AS last_end
      FROM contracts GROUP BY member_id),
s AS (SELECT member_id, count(*) AS sessions FROM training_schedule GROUP BY member_id)
SELECT m.member_id,
       coalesce(c.contracts, 0) AS contracts,
       coalesce(s.sessions, 0) AS sessions,
       CAST(coalesce(paid.paid, 0) AS DECIMAL(20,2)) AS paid,
       c.first_start, c.last_end
FROM members m
LEFT JOIN c ON c.member_id = m.member_id
LEFT JOIN s ON s.member_id = m.member_id
LEFT JOIN paid ON paid.member_id = m.member_id
