-- Trainer slots holding two or more sessions that are not cancelled.
SELECT employee_id, training_date_time, count(*) AS sessions,
       min(training_id) AS first_training_id, max(training_id) AS last_training_id
FROM training_schedule
WHERE coalesce(lower(rtrim(status)) <> 'cancelled', true)
GROUP BY 1, 2 HAVING count(*) >= 2
