-- Recommendations for carts from task-4 rules: best rule per (cart, item),
-- then the top three items per cart.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL
           AND item_id IN (SELECT item_id FROM item_catalog)),
c1 AS (SELECT item_id, count(*) AS c FROM held GROUP BY item_id),
f1 AS (SELECT c1.* FROM c1, n WHERE 100 * c >= n.n),
h1 AS (SELECT held.* FROM held JOIN f1 USING (item_id)),
c2 AS (SELECT a.item_id AS a, b.item_id AS b, count(*) AS c
       FROM h1 a JOIN h1 b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
       GROUP BY ALL HAVING 100 * count(*) >= (SELECT n FROM n)),
t2 AS (SELECT a.trans_id, a.item_id AS a, b.item_id AS b
       FROM h1 a JOIN h1 b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
       WHERE (a.item_id, b.item_id) IN (SELECT (a, b) FROM c2)),
c3 AS (SELECT t2.a, t2.b, h.item_id AS c, count(*) AS n3
       FROM t2 JOIN h1 h ON h.trans_id = t2.trans_id AND h.item_id > t2.b
       GROUP BY ALL HAVING 100 * count(*) >= (SELECT n FROM n)),
sets AS (SELECT [item_id] AS items, c FROM f1
         UNION ALL SELECT [a, b], c FROM c2
         UNION ALL SELECT [a, b, c], n3 FROM c3),
split AS (SELECT list_filter(s.items, lambda x: x <> y.y) AS antecedent, y.y AS consequent,
                 s.c AS support_count
          FROM sets s, LATERAL (SELECT unnest(s.items) AS y) y
          WHERE len(s.items) >= 2),
rules AS (
  SELECT sp.antecedent, sp.consequent, CAST(sp.support_count AS BIGINT) AS support_count,
         CAST(a.c AS BIGINT) AS antecedent_count,
         ((2000 * sp.support_count + n.n) // (2 * n.n)) / 10.0 AS support_pct,
         ((2000 * sp.support_count + a.c) // (2 * a.c)) / 10.0 AS confidence_pct
  FROM split sp JOIN sets a ON a.items = sp.antecedent, n
  WHERE 100 * sp.support_count >= 30 * a.c),
cart_sets AS (SELECT cart_id, list(DISTINCT item_id) AS cart FROM carts
              WHERE item_id IS NOT NULL GROUP BY cart_id),
applicable AS (
  SELECT c.cart_id, r.* FROM cart_sets c JOIN rules r
    ON list_has_all(c.cart, r.antecedent) AND NOT list_contains(c.cart, r.consequent)),
best AS (
  SELECT *, row_number() OVER (
    PARTITION BY cart_id, consequent
    ORDER BY CAST(support_count AS DECIMAL(38, 18)) / antecedent_count DESC,
             support_count DESC, len(antecedent), antecedent) AS r1
  FROM applicable),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cart_id
    ORDER BY CAST(support_count AS DECIMAL(38, 18)) / antecedent_count DESC,
             support_count DESC, consequent) AS rank
  FROM best WHERE r1 = 1)
SELECT cart_id, CAST(rank AS INTEGER) AS rank, consequent AS item_id, antecedent,
       confidence_pct, support_pct
FROM ranked WHERE rank <= 3
