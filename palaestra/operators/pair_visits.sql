-- Admitted entries paired with the member's next exit in (ts, seq) order.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, member_id, lower(trim(kind)) AS kind, ts
  FROM gate_events
  WHERE member_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(kind)) IN ('in', 'out')
  ORDER BY seq
), nxt AS (
  SELECT seq, member_id, kind, ts,
         first(CASE WHEN kind = 'out' THEN ts END IGNORE NULLS) OVER (
           PARTITION BY member_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
         ) AS next_out
  FROM ev
), dec AS (
  SELECT n.seq, n.member_id, n.ts, n.next_out, min(c.contract_id) AS contract_id
  FROM nxt n
  JOIN contracts c
    ON c.member_id = n.member_id AND lower(rtrim(c.status)) = 'active' AND c.end_date >= CAST(n.ts AS DATE)
  WHERE n.kind = 'in'
  GROUP BY n.seq, n.member_id, n.ts, n.next_out
)
SELECT seq AS visit_seq, member_id, contract_id, ts AS check_in_time, next_out AS check_out_time FROM dec
