-- Entries and exits per gate in 15-minute windows.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, lower(trim(kind)) AS kind, ts, gate
  FROM gate_events
  WHERE member_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(kind)) IN ('in', 'out')
  ORDER BY seq
)
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, gate,
       count(*) FILTER (WHERE kind = 'in') AS entries, count(*) FILTER (WHERE kind = 'out') AS exits
FROM ev GROUP BY 1, 2
