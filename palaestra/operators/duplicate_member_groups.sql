-- Members sharing trimmed, case-folded last and first name and birth date, with their group.
WITH k AS (
  SELECT member_id, lower(trim(last_name)) AS l, lower(trim(first_name)) AS f, birth_date AS b
  FROM members WHERE last_name IS NOT NULL AND first_name IS NOT NULL AND birth_date IS NOT NULL
), g AS (
  SELECT l, f, b, min(member_id) AS group_id, count(*) AS group_size FROM k GROUP BY l, f, b HAVING count(*) > 1
)
SELECT k.member_id, g.group_id, g.group_size FROM k JOIN g USING (l, f, b)
