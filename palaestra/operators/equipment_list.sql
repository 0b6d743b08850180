-- All inventory items (no status filter).
SELECT equipment_id, title, type, status, purchase_date, description FROM equipment
