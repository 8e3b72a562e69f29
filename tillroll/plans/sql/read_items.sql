-- One row per catalog id with the name of its latest version.
SELECT item_id, item_name
FROM (
  SELECT item_id, item_name,
         row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rn
  FROM item_catalog WHERE item_id IS NOT NULL
) WHERE rn = 1
