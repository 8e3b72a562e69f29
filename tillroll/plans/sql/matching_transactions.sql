-- (set, transaction) for every transaction holding all members of a bundle set.
WITH sets AS (SELECT DISTINCT list_sort(list_distinct(items)) AS items FROM bundles
              WHERE items IS NOT NULL AND len(list_distinct(items)) > 0),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
members AS (SELECT items, unnest(items) AS item_id FROM sets)
SELECT m.items, h.trans_id
FROM members m JOIN held h USING (item_id)
GROUP BY m.items, h.trans_id
HAVING count(*) = len(m.items)
