-- Report lines of the catalogued itemsets and rules at s = 1, K = 2, c = 30, in order.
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
names AS (
  SELECT item_id, item_name FROM (
    SELECT item_id, item_name,
           row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rn
    FROM item_catalog WHERE item_id IS NOT NULL) WHERE rn = 1),
ante AS (
  SELECT r.antecedent, r.consequent,
         string_agg(coalesce(nm.item_name, CAST(x.item_id AS VARCHAR)), ', ' ORDER BY x.pos) AS names
  FROM rules r, LATERAL (SELECT unnest(r.antecedent) AS item_id, generate_subscripts(r.antecedent, 1) AS pos) x
  LEFT JOIN names nm ON nm.item_id = x.item_id
  GROUP BY r.antecedent, r.consequent),
sets_named AS (
  SELECT s.items, any_value(s.c) AS c,
         string_agg(coalesce(nm.item_name, CAST(x.item_id AS VARCHAR)), ', ' ORDER BY x.pos) AS names
  FROM sets s, LATERAL (SELECT unnest(s.items) AS item_id, generate_subscripts(s.items, 1) AS pos) x
  LEFT JOIN names nm ON nm.item_id = x.item_id
  WHERE len(s.items) <= 2
  GROUP BY s.items)
SELECT 'itemsets' AS section, row_number() OVER (ORDER BY len(items), items) AS line_no,
       '{ ' || names || ' } ... ' || printf('%.1f', ((2000 * c + n.n) // (2 * n.n)) / 10.0) || '%' AS line
FROM sets_named, n
UNION ALL
SELECT 'rules', row_number() OVER (ORDER BY len(r.antecedent), r.antecedent, r.consequent),
       '{ ' || a.names || ' } -> { ' || coalesce(cn.item_name, CAST(r.consequent AS VARCHAR))
       || ' } ... support = ' || printf('%.1f', r.support_pct) || '%, confidence = '
       || printf('%.1f', r.confidence_pct) || '%'
FROM rules r JOIN ante a USING (antecedent, consequent)
LEFT JOIN names cn ON cn.item_id = r.consequent
