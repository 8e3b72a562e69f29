-- Items whose rows carry two or more distinct non-null names.
WITH names AS (
  SELECT item_id, list_sort(list_distinct(list(item_name))) AS names
  FROM item_catalog WHERE item_id IS NOT NULL GROUP BY item_id),
latest AS (
  SELECT item_id, item_name AS latest_name,
         row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rn
  FROM item_catalog WHERE item_id IS NOT NULL)
SELECT n.item_id, CAST(len(n.names) AS BIGINT) AS n_names, n.names, l.latest_name
FROM names n JOIN latest l ON l.item_id = n.item_id AND l.rn = 1
WHERE len(n.names) >= 2
