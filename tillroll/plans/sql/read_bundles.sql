-- Bundles with canonical member lists.
SELECT bundle_id, bundle_name,
       coalesce(list_sort(list_distinct(items)), []::BIGINT[]) AS items,
       CAST(coalesce(len(list_distinct(items)), 0) AS BIGINT) AS set_size,
       CAST(coalesce(len(items), 0) AS BIGINT) AS n_raw
FROM bundles
