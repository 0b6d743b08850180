-- Open visits entered at least 12 hours before 2025-07-01.
SELECT visit_id, member_id, check_in_time,
       epoch_us(TIMESTAMP '2025-07-01 00:00:00' - check_in_time) / 3600000000.0 AS hours_open
FROM visits
WHERE check_out_time IS NULL AND check_in_time <= TIMESTAMP '2025-06-30 12:00:00'
