-- Each valid exit: the member's first exit closes all their open visits.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, member_id, lower(trim(kind)) AS kind, ts
  FROM gate_events
  WHERE member_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(kind)) IN ('in', 'out')
  ORDER BY seq
), outs AS (
  SELECT seq, member_id,
         row_number() OVER (PARTITION BY member_id ORDER BY ts, seq) AS k
  FROM ev WHERE kind = 'out'
), open_v AS (
  SELECT member_id, count(*) AS n FROM visits WHERE check_out_time IS NULL GROUP BY member_id
)
SELECT o.seq, o.member_id,
       (CASE WHEN o.k = 1 THEN coalesce(v.n, 0) ELSE 0 END) > 0 AS ok,
       CASE WHEN o.k = 1 THEN coalesce(v.n, 0) ELSE 0 END AS closed,
       CASE WHEN (CASE WHEN o.k = 1 THEN coalesce(v.n, 0) ELSE 0 END) = 0 THEN 'no_open_visit' END AS reason
FROM outs o LEFT JOIN open_v v ON v.member_id = o.member_id
