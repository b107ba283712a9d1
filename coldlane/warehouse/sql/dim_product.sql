-- One row per item, tied to its commodity.
SELECT row_number() OVER (ORDER BY item_id) AS product_key, item_id,
    ifnull(c.commodity_key, -1) AS commodity_key, p.commodity_id, item_description, item_category,
    pack_size, unit_of_measure, organic_conventional_flag, active_flag, weight_per_case,
    missing_commodity, (c.commodity_key IS NULL)::INT AS commodity_defaulted, is_clean
FROM stg_product_master p
LEFT JOIN dim_commodity c ON c.commodity_id = p.commodity_id AND c.commodity_key > 0
WHERE dedup_rank = 1
UNION ALL
SELECT -1, 'UNKNOWN', -1, NULL, 'Unknown', NULL, NULL, NULL, NULL, 'N', NULL, 0, 0, 0
