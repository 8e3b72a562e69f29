-- Every bundle by id: transactions holding all its members and a named report line.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
b AS (SELECT bundle_id, coalesce(list_sort(list_distinct(items)), []::BIGINT[]) AS items FROM bundles),
sets AS (SELECT DISTINCT items FROM b WHERE len(items) > 0),
members AS (SELECT items, unnest(items) AS item_id, generate_subscripts(items, 1) AS pos FROM sets),
hits AS (SELECT m.items, h.trans_id FROM members m JOIN held h USING (item_id)
         GROUP BY m.items, h.trans_id HAVING count(*) = len(m.items)),
counts AS (SELECT s.items, count(h.trans_id) AS c FROM sets s LEFT JOIN hits h USING (items)
           GROUP BY s.items),
names AS (
  SELECT item_id, item_name FROM (
    SELECT item_id, item_name,
           row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rn
    FROM item_catalog WHERE item_id IS NOT NULL) WHERE rn = 1),
named AS (SELECT m.items,
                 string_agg(coalesce(nm.item_name, CAST(m.item_id AS VARCHAR)), ', ' ORDER BY m.pos) AS names
          FROM members m LEFT JOIN names nm USING (item_id) GROUP BY m.items),
scored AS (SELECT c.items, c.c, ((2000 * c.c + n.n) // (2 * n.n)) / 10.0 AS pct, nd.names
           FROM counts c JOIN named nd USING (items), n)
SELECT b.bundle_id, b.items, CAST(s.c AS BIGINT) AS support_count, s.pct AS support_pct,
       CASE WHEN s.items IS NOT NULL THEN '{ ' || s.names || ' } ... ' || printf('%.1f', s.pct) || '%' END
         AS line
FROM b LEFT JOIN scored s USING (items)
