-- Sessions, cancellations and distinct clients per trainer per Monday-started week.
SELECT employee_id, CAST(date_trunc('week', training_date_time) AS DATE) AS week_start,
       count(*) FILTER (WHERE coalesce(lower(rtrim(status)) <> 'cancelled', true)) AS sessions,
       count(*) FILTER (WHERE lower(rtrim(status)) = 'cancelled') AS cancelled,
       count(DISTINCT CASE WHEN coalesce(lower(rtrim(status)) <> 'cancelled', true) THEN member_id END) AS members
FROM training_schedule GROUP BY 1, 2
