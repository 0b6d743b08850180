-- Per hall and weekday (1 = Sunday), the busiest hour of non-cancelled sessions; ties to the earliest hour.
WITH per AS (
  SELECT t.hall_id, CAST(dayofweek(t.training_date_time) + 1 AS INTEGER) AS weekday,
         CAST(hour(t.training_date_time) AS INTEGER) AS hour, count(*) AS sessions
  FROM training_schedule t JOIN halls h ON h.hall_id = t.hall_id
  WHERE coalesce(lower(rtrim(t.status)) <> 'cancelled', true)
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hall_id, weekday ORDER BY sessions DESC, hour) AS r FROM per
)
SELECT hall_id, weekday, hour, sessions FROM ranked WHERE r = 1
