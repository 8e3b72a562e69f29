-- Lines whose item appears in the catalog (any version).
SELECT trans_id, item_id FROM trans
WHERE item_id IN (SELECT item_id FROM item_catalog)
