-- Running Active contracts and distinct members per plan on 2025-06-30.
SELECT s.subscription_type_id, s.title,
       count(c.contract_id) AS contracts,
       count(DISTINCT c.member_id) AS members
FROM subscription_types s
LEFT JOIN contracts c
  ON c.subscription_type_id = s.subscription_type_id
 AND lower(rtrim(c.status)) = 'active'
 AND c.start_date <= DATE '2025-06-30' AND c.end_date >= DATE '2025-06-30'
GROUP BY s.subscription_type_id, s.title
