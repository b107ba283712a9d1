-- Rows and unresolved keys per fact and contract tier.
WITH facts(table_name, match_tier, lowest_key) AS (
    SELECT 'fact_load_freight', 'None', carrier_key FROM fact_load_freight
    UNION ALL
    SELECT 'fact_contract_price', match_tier, commodity_key FROM fact_contract_price
    UNION ALL
    SELECT 'fact_sales_order_line', match_tier, least(customer_key, product_key)
    FROM fact_sales_order_line
)
SELECT table_name, match_tier, count(*) AS row_count,
    count(*) FILTER (lowest_key = -1) AS unresolved_rows
FROM facts
GROUP BY ALL
