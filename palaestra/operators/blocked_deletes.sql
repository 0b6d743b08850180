-- Contract delete requests whose contract is still named by visits.
WITH r AS (
  SELECT DISTINCT ON (seq) seq, payload FROM service_requests
  WHERE lower(trim(method)) = 'delete_contract' ORDER BY seq
), p AS (
  SELECT seq,
         trim(CASE WHEN json_type(payload, '$.contract_id') = 'VARCHAR' THEN json_extract_string(payload, '$.contract_id')
                   ELSE CAST(json_extract(payload, '$.contract_id') AS VARCHAR) END) AS raw
  FROM r WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), k AS (
  SELECT seq, TRY_CAST(raw AS BIGINT) AS contract_id FROM p WHERE regexp_full_match(raw, '[+-]?[0-9]+')
)
SELECT k.seq, k.contract_id, 'visits' AS blocking_table, count(*) AS children
FROM k JOIN contracts c ON c.contract_id = k.contract_id
JOIN visits v ON v.contract_id = k.contract_id
GROUP BY k.seq, k.contract_id
