-- Visits and distinct members inside at every hour start of the half year.
WITH h AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-06-30 23:00:00', INTERVAL 1 HOUR)) AS hour_start
), v AS (
  SELECT member_id, check_in_time AS s, coalesce(check_out_time, TIMESTAMP '2025-07-01 00:00:00') AS e
  FROM visits
)
SELECT h.hour_start, count(v.member_id) AS present_visits, count(DISTINCT v.member_id) AS present_members
FROM h LEFT JOIN v ON v.s <= h.hour_start AND h.hour_start < v.e
GROUP BY h.hour_start
