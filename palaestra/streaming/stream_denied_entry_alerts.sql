-- Cards refused three or more times within one clock hour.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, member_id, lower(trim(kind)) AS kind, ts
  FROM gate_events
  WHERE member_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(kind)) IN ('in', 'out')
  ORDER BY seq
), d AS (
  SELECT e.seq, e.member_id, e.ts, min(c.contract_id) IS NOT NULL AS ok
  FROM ev e
  LEFT JOIN contracts c
    ON c.member_id = e.member_id AND lower(rtrim(c.status)) = 'active' AND c.end_date >= CAST(e.ts AS DATE)
  WHERE e.kind = 'in'
  GROUP BY e.seq, e.member_id, e.ts
)
SELECT member_id, date_trunc('hour', ts) AS hour_start, count(*) AS denied
FROM d WHERE NOT ok GROUP BY 1, 2 HAVING count(*) >= 3
