-- Entries at or after a member's soft delete, from visits and the turnstile feed.
WITH d AS (SELECT member_id, deleted_at FROM members WHERE deleted_at IS NOT NULL),
ev AS (
  SELECT DISTINCT ON (seq) seq, member_id, ts FROM gate_events
  WHERE ts IS NOT NULL AND member_id IS NOT NULL AND lower(trim(kind)) = 'in'
  ORDER BY seq
)
SELECT 'visits' AS source, v.visit_id AS record_id, v.member_id, v.check_in_time AS at, d.deleted_at
FROM visits v JOIN d ON d.member_id = v.member_id WHERE v.check_in_time >= d.deleted_at
UNION ALL
SELECT 'gate_events', e.seq, e.member_id, e.ts, d.deleted_at
FROM ev e JOIN d ON d.member_id = e.member_id WHERE e.ts >= d.deleted_at
