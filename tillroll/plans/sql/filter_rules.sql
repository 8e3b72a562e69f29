-- Requested rules reaching support 1 and confidence 30 (exact on counts).
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
req AS (SELECT DISTINCT list_sort(list_distinct(antecedent)) AS antecedent, consequent
        FROM rule_requests
        WHERE antecedent IS NOT NULL AND len(list_distinct(antecedent)) > 0
          AND consequent IS NOT NULL
          AND NOT list_contains(list_distinct(antecedent), consequent)),
sets AS (SELECT antecedent AS items FROM req
         UNION SELECT list_sort(list_append(antecedent, consequent)) FROM req),
members AS (SELECT items, unnest(items) AS item_id FROM sets),
hits AS (SELECT m.items, h.trans_id FROM members m JOIN held h USING (item_id)
         GROUP BY m.items, h.trans_id HAVING count(*) = len(m.items)),
counts AS (SELECT s.items, coalesce(count(h.trans_id), 0) AS c
           FROM sets s LEFT JOIN hits h USING (items) GROUP BY s.items),
scored AS (
  SELECT r.antecedent, r.consequent, CAST(w.c AS BIGINT) AS support_count,
         CAST(a.c AS BIGINT) AS antecedent_count,
         ((2000 * w.c + n.n) // (2 * n.n)) / 10.0 AS support_pct,
         CASE WHEN a.c > 0 THEN ((2000 * w.c + a.c) // (2 * a.c)) / 10.0 END AS confidence_pct
  FROM req r
  JOIN counts w ON w.items = list_sort(list_append(r.antecedent, r.consequent))
  JOIN counts a ON a.items = r.antecedent, n)
SELECT scored.* FROM scored, n WHERE 100 * support_count >= n.n AND antecedent_count > 0
  AND 100 * support_count >= 30 * antecedent_count
