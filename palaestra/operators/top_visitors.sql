-- The ten members with most stored visits.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, member_id) AS INTEGER) AS rank,
       member_id, count(*) AS visits
FROM visits GROUP BY member_id
ORDER BY visits DESC, member_id
LIMIT 10
