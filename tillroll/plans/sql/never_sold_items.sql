-- Catalogued ids on no line with a transaction id, named from their latest version.
WITH latest AS (
  SELECT item_id, item_name,
         row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rn
  FROM item_catalog WHERE item_id IS NOT NULL)
SELECT item_id, item_name FROM latest
WHERE rn = 1 AND item_id NOT IN (
  SELECT item_id FROM trans WHERE trans_id IS NOT NULL AND item_id IS NOT NULL)
