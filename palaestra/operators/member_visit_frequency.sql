-- Visits and distinct visit days per member and month.
SELECT member_id, CAST(date_trunc('month', check_in_time) AS DATE) AS month,
       count(*) AS visits, count(DISTINCT CAST(check_in_time AS DATE)) AS days
FROM visits GROUP BY 1, 2
