-- One open-ended price per HQ and commodity.
SELECT contract_price_key, p.customer_hq_id, p.commodity_id, -1::BIGINT AS customer_key,
    ifnull(hq.customer_key, -1) AS customer_hq_key, -1::BIGINT AS product_key,
    ifnull(c.commodity_key, -1) AS commodity_key, 19000101 AS effective_date_key,
    99991231 AS expiration_date_key, contract_fob, contract_type, 'Tier3_HQCommodity' AS match_tier,
    'Active' AS date_status, (c.commodity_key IS NULL)::INT AS commodity_not_in_dim, batch_id
FROM stg_contract_pricing p
LEFT JOIN dim_customer hq ON hq.customer_id = p.customer_hq_id AND hq.customer_key > 0
LEFT JOIN dim_commodity c ON c.commodity_id = p.commodity_id AND c.commodity_key > 0
WHERE p.is_clean = 1
