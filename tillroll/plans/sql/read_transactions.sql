-- Every stored line as (transaction, item), nulls and repeats kept.
SELECT trans_id, item_id FROM trans
