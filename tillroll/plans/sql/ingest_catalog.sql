-- One current catalog row per id from its latest version, with the version count.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rn,
         count(DISTINCT updated_at) OVER (PARTITION BY item_id) AS nv
  FROM item_catalog WHERE item_id IS NOT NULL)
SELECT item_id, item_name, dept, timezone('UTC', updated_at) AS updated_at,
       CAST(nv AS BIGINT) AS n_versions
FROM ranked WHERE rn = 1
