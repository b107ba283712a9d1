-- Clean produce lines with their keys, contract price and variance.
SELECT line_key, sales_id, load_id, l.item_id, ifnull(c.customer_key, -1) AS customer_key,
    l.customer_id, c.customer_hq_id, c.status_code, ifnull(p.product_key, -1) AS product_key,
    p.commodity_id, strftime(ship_date, '%Y%m%d')::INT AS ship_date_key, ship_date, qty, actual_fob,
    revenue, contract_price_key, contract_fob,
    if(contract_price_key IS NULL, 'NoMatch', 'Tier3_HQCommodity') AS match_tier,
    (actual_fob::DECIMAL(19, 6) - contract_fob)::DECIMAL(19, 6) AS variance_per_case,
    variance_per_case::DECIMAL(38, 6) * qty AS total_variance,
    total_variance AS excess_sales_profit,
    (contract_price_key IS NULL)::INT AS no_match,
    ifnull(total_variance < 0, false)::INT AS negative_variance,
    l.batch_id
FROM stg_sales_order_line l
ANTI JOIN stg_product_master fee
    ON fee.non_produce = 1 AND upper(trim(fee.item_id, ' ')) = upper(trim(l.item_id, ' '))
LEFT JOIN dim_customer c ON c.customer_id = l.customer_id AND c.customer_key > 0
LEFT JOIN dim_product p ON p.item_id = l.item_id AND p.product_key > 0
LEFT JOIN stg_contract_pricing k
    ON k.is_clean = 1 AND k.customer_hq_id = c.customer_hq_id AND k.commodity_id = p.commodity_id
WHERE l.is_clean = 1
