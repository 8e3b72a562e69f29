-- Every rule request by id: validity, counts, percentages and a named report line.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
r AS (SELECT rule_id, coalesce(list_sort(list_distinct(antecedent)), []::BIGINT[]) AS antecedent,
             consequent FROM rule_requests),
v AS (SELECT *, len(antecedent) > 0 AND consequent IS NOT NULL
                AND NOT coalesce(list_contains(antecedent, consequent), false) AS is_valid FROM r),
req AS (SELECT DISTINCT antecedent, consequent FROM v WHERE is_valid),
sets AS (SELECT antecedent AS items FROM req
         UNION SELECT list_sort(list_append(antecedent, consequent)) FROM req),
members AS (SELECT items, unnest(items) AS item_id FROM sets),
hits AS (SELECT m.items, h.trans_id FROM members m JOIN held h USING (item_id)
         GROUP BY m.items, h.trans_id HAVING count(*) = len(m.items)),
counts AS (SELECT s.items, count(h.trans_id) AS c FROM sets s LEFT JOIN hits h USING (items)
           GROUP BY s.items),
names AS (
  SELECT item_id, item_name FROM (
    SELECT item_id, item_name,
           row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rn
    FROM item_catalog WHERE item_id IS NOT NULL) WHERE rn = 1),
ante_names AS (
  SELECT q.antecedent,
         string_agg(coalesce(nm.item_name, CAST(x.item_id AS VARCHAR)), ', ' ORDER BY x.pos) AS names
  FROM (SELECT DISTINCT antecedent FROM req) q,
       LATERAL (SELECT unnest(q.antecedent) AS item_id, generate_subscripts(q.antecedent, 1) AS pos) x
  LEFT JOIN names nm ON nm.item_id = x.item_id GROUP BY q.antecedent),
scored AS (
  SELECT q.antecedent, q.consequent, w.c AS sc, a.c AS ac,
         ((2000 * w.c + n.n) // (2 * n.n)) / 10.0 AS sp,
         CASE WHEN a.c > 0 THEN ((2000 * w.c + a.c) // (2 * a.c)) / 10.0 END AS cp,
         an.names AS anames, coalesce(cn.item_name, CAST(q.consequent AS VARCHAR)) AS cname
  FROM req q
  JOIN counts w ON w.items = list_sort(list_append(q.antecedent, q.consequent))
  JOIN counts a ON a.items = q.antecedent
  JOIN ante_names an ON an.antecedent = q.antecedent
  LEFT JOIN names cn ON cn.item_id = q.consequent, n)
SELECT v.rule_id, v.antecedent, v.consequent, v.is_valid,
       CAST(s.sc AS BIGINT) AS support_count, CAST(s.ac AS BIGINT) AS antecedent_count,
       s.sp AS support_pct, s.cp AS confidence_pct,
       CASE WHEN v.is_valid THEN '{ ' || s.anames || ' } -> { ' || s.cname || ' } ... support = '
            || printf('%.1f', s.sp) || '%, confidence = ' || coalesce(printf('%.1f', s.cp), 'null') || '%' END
         AS line
FROM v LEFT JOIN scored s ON v.is_valid AND s.antecedent = v.antecedent AND s.consequent = v.consequent
