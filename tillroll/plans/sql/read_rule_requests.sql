-- Rule requests with canonical antecedent and validity flag.
WITH r AS (
  SELECT rule_id, coalesce(list_sort(list_distinct(antecedent)), []::BIGINT[]) AS antecedent,
         consequent FROM rule_requests)
SELECT rule_id, antecedent, consequent,
       len(antecedent) > 0 AND consequent IS NOT NULL
         AND NOT coalesce(list_contains(antecedent, consequent), false) AS is_valid
FROM r
