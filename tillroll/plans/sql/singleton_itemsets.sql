-- One single-item set per distinct catalog id.
SELECT DISTINCT [item_id] AS items FROM item_catalog WHERE item_id IS NOT NULL
