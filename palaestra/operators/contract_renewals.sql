-- Each contract with the member's next contract by (start_date, contract_id).
WITH o AS (
  SELECT contract_id, member_id, end_date,
         lead(contract_id) OVER w AS next_contract_id,
         lead(start_date) OVER w AS next_start
  FROM contracts
  WINDOW w AS (PARTITION BY member_id ORDER BY start_date, contract_id)
)
SELECT contract_id, member_id, end_date, next_contract_id,
       CAST(next_start - end_date AS INTEGER) AS gap_days,
       coalesce(CAST(next_start - end_date AS INTEGER) <= 30, false) AS renewed
FROM o
