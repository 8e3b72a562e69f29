-- Rule requests that are malformed or repeat an earlier one, with all reasons.
WITH known AS (SELECT DISTINCT item_id FROM item_catalog WHERE item_id IS NOT NULL),
r AS (SELECT rule_id, antecedent, consequent,
             coalesce(list_sort(list_distinct(antecedent)), []::BIGINT[]) AS canon
      FROM rule_requests),
unknown AS (
  SELECT DISTINCT rule_id FROM (
    SELECT rule_id, unnest(antecedent) AS item_id FROM r
    UNION ALL SELECT rule_id, consequent FROM r) u
  WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM known)),
dup AS (SELECT rule_id FROM (
          SELECT rule_id, row_number() OVER (PARTITION BY canon, consequent ORDER BY rule_id) AS k
          FROM r WHERE consequent IS NOT NULL) WHERE k > 1),
flags AS (
  SELECT rule_id, list_filter([
    CASE WHEN antecedent IS NULL THEN 'null_antecedent' END,
    CASE WHEN antecedent IS NOT NULL AND len(list_filter(antecedent, lambda x: x IS NOT NULL)) = 0
         THEN 'empty_antecedent' END,
    CASE WHEN list_contains(list_transform(antecedent, lambda x: x IS NULL), true) THEN 'null_element' END,
    CASE WHEN len(list_distinct(antecedent)) < len(list_filter(antecedent, lambda x: x IS NOT NULL))
         THEN 'repeated_item' END,
    CASE WHEN consequent IS NULL THEN 'null_consequent' END,
    CASE WHEN list_contains(canon, consequent) THEN 'consequent_in_antecedent' END,
    CASE WHEN rule_id IN (SELECT rule_id FROM unknown) THEN 'unknown_item' END,
    CASE WHEN rule_id IN (SELECT rule_id FROM dup) THEN 'duplicate' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM r)
SELECT rule_id, list_sort(reasons) AS reasons FROM flags WHERE len(reasons) > 0
