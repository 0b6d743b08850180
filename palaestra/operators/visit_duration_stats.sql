-- Count, mean, exact median and longest closed visit per member, in minutes.
WITH l AS (
  SELECT member_id, epoch_us(check_out_time - check_in_time) / 60000000.0 AS minutes
  FROM visits WHERE check_out_time IS NOT NULL AND check_out_time >= check_in_time
)
SELECT member_id, count(*) AS visits, avg(minutes) AS mean_minutes,
       median(minutes) AS median_minutes, max(minutes) AS max_minutes
FROM l GROUP BY member_id
