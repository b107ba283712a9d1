-- Each sales line with every rule that matches it, and once more with no rule as the last resort.
WITH lines AS (
    SELECT sales_id, load_id, item_id, ship_date, qty, actual_fob, unnest([1, 2, 3]) AS tier_number,
        unnest([customer_id, customer_hq_id, customer_hq_id]) AS party_id,
        unnest([item_id, item_id, commodity_id]) AS product_id
    FROM fact_sales_order_line
)
SELECT sales_id, load_id, item_id, ship_date, match_tier, tier_number, contract_price_key,
    contract_fob, (actual_fob::DECIMAL(38, 6) - contract_fob) * qty AS total_variance,
    ship_date BETWEEN effective_date AND expiration_date AS in_force
FROM lines
JOIN rule_offers USING (tier_number, party_id, product_id)
UNION ALL
SELECT sales_id, load_id, item_id, ship_date, 'NoMatch', 4, NULL, NULL, NULL, true
FROM fact_sales_order_line
