-- Visits, distinct members and open visits per entry day.
SELECT CAST(check_in_time AS DATE) AS day, count(*) AS visits, count(DISTINCT member_id) AS members,
       count(*) FILTER (WHERE check_out_time IS NULL) AS open_visits
FROM visits GROUP BY 1
