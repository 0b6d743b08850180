-- Each valid entry judged against Active contracts ending on or after its day.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, member_id, lower(trim(kind)) AS kind, ts
  FROM gate_events
  WHERE member_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(kind)) IN ('in', 'out')
  ORDER BY seq
)
SELECT e.seq, e.member_id, e.ts AS check_in_time,
       min(c.contract_id) IS NOT NULL AS ok,
       min(c.contract_id) AS contract_id,
       CASE WHEN min(c.contract_id) IS NULL THEN 'no_eligible_contract' END AS reason
FROM ev e
LEFT JOIN contracts c
  ON c.member_id = e.member_id AND lower(rtrim(c.status)) = 'active' AND c.end_date >= CAST(e.ts AS DATE)
WHERE e.kind = 'in'
GROUP BY e.seq, e.member_id, e.ts
