-- The ten items on the most lines, with line and transaction shares.
WITH lines AS (SELECT * FROM trans WHERE item_id IS NOT NULL),
nl AS (SELECT count(*) AS n FROM lines),
n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
per AS (SELECT item_id, count(*) AS n_lines, count(DISTINCT trans_id) AS n_tx
        FROM lines GROUP BY item_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY n_lines DESC, item_id) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, item_id, CAST(n_lines AS BIGINT) AS n_lines,
       ((2000 * n_lines + nl.n) // (2 * nl.n)) / 10.0 AS line_share_pct,
       CAST(n_tx AS BIGINT) AS n_transactions,
       ((2000 * n_tx + n.n) // (2 * n.n)) / 10.0 AS transaction_share_pct
FROM ranked, nl, n WHERE rank <= 10
