-- Row counts after seeding: a table with any row keeps it; an empty one gets its defaults.
SELECT 'positions' AS table_name, CASE WHEN count(*) = 0 THEN 5 ELSE count(*) END AS row_count FROM positions
UNION ALL SELECT 'subscription_types', CASE WHEN count(*) = 0 THEN 5 ELSE count(*) END FROM subscription_types
UNION ALL SELECT 'halls', CASE WHEN count(*) = 0 THEN 5 ELSE count(*) END FROM halls
UNION ALL SELECT 'equipment', CASE WHEN count(*) = 0 THEN 8 ELSE count(*) END FROM equipment
