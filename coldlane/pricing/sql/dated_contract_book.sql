-- The clean rules that apply on 2025-02-28 or later, with dimension keys.
SELECT contract_price_key, scope_tier, r.customer_hq_id, ifnull(c.customer_key, -1) AS customer_key,
    ifnull(p.product_key, -1) AS product_key, ifnull(k.commodity_key, -1) AS commodity_key,
    strftime(effective_date, '%Y%m%d')::INT AS effective_date_key,
    strftime(expiration_date, '%Y%m%d')::INT AS expiration_date_key, contract_fob,
    if(effective_date > DATE '2025-02-28', 'Future', 'Active') AS date_status,
    (r.customer_id IS DISTINCT FROM c.customer_id)::INT AS customer_not_in_dim,
    (r.item_id IS DISTINCT FROM p.item_id)::INT AS product_not_in_dim,
    (r.commodity_id IS DISTINCT FROM k.commodity_id)::INT AS commodity_not_in_dim
FROM dated_contract_staging r
LEFT JOIN dim_customer c ON c.customer_id = r.customer_id AND c.customer_key > 0
LEFT JOIN dim_product p ON p.item_id = r.item_id AND p.product_key > 0
LEFT JOIN dim_commodity k ON k.commodity_id = r.commodity_id AND k.commodity_key > 0
WHERE r.is_clean = 1 AND expiration_date >= DATE '2025-02-28'
