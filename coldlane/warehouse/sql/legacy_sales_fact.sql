-- The older export's clean produce lines with their keys, contract price and variance.
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY sales_id, load_id, item_id) AS copies,
        if(abs(check_out % 1) = 0.5, 2 * round(check_out / 2), round(check_out)) AS days,
        ifnull(fob_post_adj, price) AS actual_fob
    FROM legacy_order_lines
), clean AS (
    SELECT *, DATE '1899-12-30' + days::INT AS ship_date
    FROM lines
    WHERE copies = 1 AND qty > 0 AND actual_fob IS NOT NULL
        AND COLUMNS(['sales_id', 'load_id', 'item_id', 'ship_to', 'hq_name']) <> ''
        AND days >= DATE '0001-01-01' - DATE '1899-12-30'
        AND days <= DATE '9999-12-31' - DATE '1899-12-30'
)
SELECT concat_ws('|', sales_id, load_id, l.item_id) AS line_key, sales_id, load_id, l.item_id,
    ifnull(c.customer_key, -1) AS customer_key, ship_to AS customer_id, c.customer_hq_id,
    c.status_code, ifnull(p.product_key, -1) AS product_key, p.commodity_id,
    strftime(ship_date, '%Y%m%d')::INT AS ship_date_key, ship_date, qty, actual_fob,
    actual_fob::DECIMAL(38, 6) * qty AS revenue, contract_price_key, contract_fob,
    if(contract_price_key IS NULL, 'NoMatch', 'Tier3_HQCommodity') AS match_tier,
    (actual_fob::DECIMAL(19, 6) - contract_fob)::DECIMAL(19, 6) AS variance_per_case,
    variance_per_case::DECIMAL(38, 6) * qty AS total_variance,
    total_variance AS excess_sales_profit,
    (contract_price_key IS NULL)::INT AS no_match,
    ifnull(total_variance < 0, false)::INT AS negative_variance,
    NULL::VARCHAR AS batch_id
FROM clean l
ANTI JOIN stg_product_master fee
    ON fee.non_produce = 1 AND upper(trim(fee.item_id, ' ')) = upper(trim(l.item_id, ' '))
LEFT JOIN dim_customer c ON c.customer_id = ship_to AND c.customer_key > 0
LEFT JOIN dim_product p ON p.item_id = l.item_id AND p.product_key > 0
LEFT JOIN stg_contract_pricing k
    ON k.is_clean = 1 AND k.customer_hq_id = c.customer_hq_id AND k.commodity_id = p.commodity_id
