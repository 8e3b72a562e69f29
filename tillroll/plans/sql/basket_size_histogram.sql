-- Transactions by number of distinct non-null items.
WITH sizes AS (SELECT trans_id, count(DISTINCT item_id) AS basket_size
               FROM trans WHERE trans_id IS NOT NULL GROUP BY trans_id)
SELECT CAST(basket_size AS BIGINT) AS basket_size, CAST(count(*) AS BIGINT) AS n_transactions
FROM sizes GROUP BY basket_size
