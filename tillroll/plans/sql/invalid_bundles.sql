-- Bundles that cannot be scored as given, with all reasons in code-point order.
WITH known AS (SELECT DISTINCT item_id FROM item_catalog WHERE item_id IS NOT NULL),
unknown AS (SELECT DISTINCT b.bundle_id FROM bundles b, LATERAL (SELECT unnest(b.items) AS item_id) m
            WHERE m.item_id IS NOT NULL AND m.item_id NOT IN (SELECT item_id FROM known)),
flags AS (
  SELECT b.bundle_id,
         CASE WHEN b.items IS NULL THEN ['null_list'] ELSE
           list_filter([
             CASE WHEN len(list_filter(b.items, lambda x: x IS NOT NULL)) = 0 THEN 'empty' END,
             CASE WHEN list_contains(list_transform(b.items, lambda x: x IS NULL), true) THEN 'null_element' END,
             CASE WHEN len(list_distinct(b.items)) < len(list_filter(b.items, lambda x: x IS NOT NULL))
                  THEN 'repeated_item' END,
             CASE WHEN b.bundle_id IN (SELECT bundle_id FROM unknown) THEN 'unknown_item' END
           ], lambda r: r IS NOT NULL) END AS reasons
  FROM bundles b)
SELECT bundle_id, list_sort(reasons) AS reasons FROM flags WHERE len(reasons) > 0
