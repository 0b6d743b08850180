-- Completed sessions whose member has no visit that day.
SELECT t.training_id, t.member_id, t.training_date_time
FROM training_schedule t
WHERE lower(rtrim(t.status)) = 'completed'
  AND NOT EXISTS (SELECT 1 FROM visits v WHERE v.member_id = t.member_id
                   AND CAST(v.check_in_time AS DATE) = CAST(t.training_date_time AS DATE))
