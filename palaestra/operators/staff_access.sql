-- Login requests resolved to live staff with a known position.
WITH r AS (
  SELECT DISTINCT seq, payload FROM service_requests
  WHERE lower(trim(method)) = 'login' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), l AS (
  SELECT seq,
         CASE WHEN json_type(payload, '$.login') = 'VARCHAR' THEN json_extract_string(payload, '$.login')
              WHEN json_type(payload, '$.login') IN ('NULL') THEN NULL
              ELSE CAST(json_extract(payload, '$.login') AS VARCHAR) END AS login
  FROM r
)
SELECT l.seq, l.login, e.employee_id,
       e.first_name || ' ' || e.last_name AS name,
       p.access_level, p.title AS position,
       coalesce(octet_length(e.password_hash) = 64, false) AS credential_well_formed
FROM l
JOIN employees e ON lower(rtrim(e.login)) = lower(rtrim(l.login)) AND e.deleted_at IS NULL
JOIN positions p ON p.position_id = e.position_id
