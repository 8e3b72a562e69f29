-- Data-quality counts per UTC load date.
WITH g AS (SELECT trans_id, item_id, store_id, sold_at, loaded_at, count(*) AS k
           FROM trans GROUP BY ALL),
known AS (SELECT DISTINCT item_id FROM item_catalog WHERE item_id IS NOT NULL)
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date,
       CAST(sum(k) AS BIGINT) AS n_lines,
       CAST(sum(CASE WHEN trans_id IS NULL THEN k ELSE 0 END) AS BIGINT) AS n_null_trans,
       CAST(sum(CASE WHEN item_id IS NULL THEN k ELSE 0 END) AS BIGINT) AS n_null_item,
       CAST(sum(k - 1) AS BIGINT) AS n_copies,
       CAST(sum(CASE WHEN item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM known)
                     THEN k ELSE 0 END) AS BIGINT) AS n_uncatalogued,
       CAST(sum(CASE WHEN epoch_us(loaded_at) - epoch_us(sold_at) > 86400000000
                     THEN k ELSE 0 END) AS BIGINT) AS n_late,
       CAST(max(floor((epoch_us(loaded_at) - epoch_us(sold_at)) / 1000000)) AS BIGINT)
         AS max_delay_seconds
FROM g GROUP BY 1
