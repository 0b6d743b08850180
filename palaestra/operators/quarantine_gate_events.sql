-- Turnstile events that cannot be used, with the first failed reason.
WITH e AS (SELECT DISTINCT ON (seq) * FROM gate_events ORDER BY seq),
j AS (
  SELECT e.seq,
         CASE WHEN e.member_id IS NULL THEN 'missing_member'
              WHEN e.ts IS NULL THEN 'missing_time'
              WHEN e.kind IS NULL OR lower(trim(e.kind)) NOT IN ('in', 'out') THEN 'bad_kind'
              WHEN NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = e.member_id) THEN 'unknown_member'
         END AS reason
  FROM e
)
SELECT seq, reason FROM j WHERE reason IS NOT NULL
