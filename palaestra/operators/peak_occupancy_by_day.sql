-- Largest number of visits open at one instant per day, and the first instant reaching it.
WITH v AS (
  SELECT check_in_time AS s, coalesce(check_out_time, TIMESTAMP '2025-07-01 00:00:00') AS e FROM visits
), days AS (
  SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day
), cand AS (
  SELECT day, CAST(day AS TIMESTAMP) AS t FROM days
  UNION
  SELECT CAST(s AS DATE), s FROM v WHERE e > s AND CAST(s AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
), cnt AS (
  SELECT c.day, c.t, (SELECT count(*) FROM v WHERE v.s <= c.t AND c.t < v.e) AS n FROM cand c
)
SELECT day, max(n) AS peak, min(t) FILTER (WHERE n = mx) AS peak_at
FROM (SELECT *, max(n) OVER (PARTITION BY day) AS mx FROM cnt)
GROUP BY day
