-- Payments named by no contract or session, or by more than one.
WITH r AS (
  SELECT payment_id, count(*) AS n FROM (
    SELECT payment_id FROM contracts UNION ALL SELECT payment_id FROM training_schedule
  ) WHERE payment_id IS NOT NULL GROUP BY payment_id
)
SELECT p.payment_id,
       CASE WHEN coalesce(r.n, 0) = 0 THEN 'unreferenced' ELSE 'shared' END AS issue,
       coalesce(r.n, 0) AS "references"
FROM payments p LEFT JOIN r ON r.payment_id = p.payment_id
WHERE coalesce(r.n, 0) <> 1
