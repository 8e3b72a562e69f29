-- Distinct canonical bundle sets with how many bundles share each.
WITH c AS (SELECT list_sort(list_distinct(items)) AS items FROM bundles WHERE items IS NOT NULL)
SELECT items, CAST(len(items) AS BIGINT) AS set_size, CAST(count(*) AS BIGINT) AS n_bundles
FROM c WHERE len(items) > 0 GROUP BY items
