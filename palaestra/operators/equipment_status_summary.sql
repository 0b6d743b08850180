-- Inventory counts by canonical type and status.
WITH e AS (
  SELECT
    CASE lower(rtrim(type)) WHEN 'machine' THEN 'Machine' WHEN 'sportsequipment' THEN 'SportsEquipment'
      WHEN 'furniture' THEN 'Furniture' WHEN 'other' THEN 'Other' ELSE 'invalid' END AS type,
    CASE lower(rtrim(status)) WHEN 'inuse' THEN 'InUse' WHEN 'underrepair' THEN 'UnderRepair'
      WHEN 'writtenoff' THEN 'WrittenOff' WHEN 'instock' THEN 'InStock' ELSE 'invalid' END AS status,
    purchase_date
  FROM equipment
)
SELECT type, status, count(*) AS items, count(purchase_date) AS dated, min(purchase_date) AS oldest_purchase
FROM e GROUP BY type, status
