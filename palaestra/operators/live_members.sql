-- Members that are not soft-deleted.
SELECT member_id, last_name, first_name, middle_name, birth_date, phone, email, passport_data
FROM members
WHERE deleted_at IS NULL
