-- Per hall and day: sessions, busiest exact slot and whether it exceeded capacity.
WITH s AS (
  SELECT t.hall_id, t.training_date_time, count(*) AS n
  FROM training_schedule t JOIN halls h ON h.hall_id = t.hall_id
  WHERE coalesce(lower(rtrim(t.status)) <> 'cancelled', true)
  GROUP BY 1, 2
)
SELECT s.hall_id, CAST(s.training_date_time AS DATE) AS day,
       CAST(sum(s.n) AS BIGINT) AS sessions, max(s.n) AS busiest_slot,
       max(s.n) > any_value(h.capacity) AS over_capacity
FROM s JOIN halls h ON h.hall_id = s.hall_id
GROUP BY 1, 2
