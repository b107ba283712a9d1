-- The gate of the staging layer.
WITH figures(table_name, raw_rows, staged_rows, clean_rows, duplicate_rows) AS (
    SELECT 'stg_sales_order_line', (SELECT count(*) FROM order_lines), count(*),
        count(*) FILTER (is_clean = 1), count(*) FILTER (duplicate_key = 1)
    FROM stg_sales_order_line
    UNION ALL
    SELECT 'stg_load_freight', (SELECT count(*) FROM freight_loads), count(*),
        count(*) FILTER (is_clean = 1), count(*) FILTER (duplicate_key = 1)
    FROM stg_load_freight
    UNION ALL
    SELECT 'stg_contract_pricing', (SELECT count(*) FROM contract_prices), count(*),
        count(*) FILTER (is_clean = 1), count(*) FILTER (duplicate_key = 1)
    FROM stg_contract_pricing
    UNION ALL
    SELECT 'stg_product_master', (SELECT count(*) FROM product_master), count(*),
        count(*) FILTER (is_clean = 1), count(*) FILTER (duplicate_key = 1)
    FROM stg_product_master
    UNION ALL
    SELECT 'stg_customer_reference', (SELECT count(*) FROM customer_reference), count(*),
        count(*) FILTER (is_clean = 1), count(*) FILTER (duplicate_key = 1)
    FROM stg_customer_reference
)
SELECT *, if(staged_rows >= raw_rows, 'PASS', 'INVESTIGATE') AS status FROM figures
