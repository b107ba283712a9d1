-- Values without a counterpart, and the rows that hold them.
WITH orphans(check_name, orphan_value) AS (
    SELECT 'line_customer', ship_to FROM order_lines ANTI JOIN dim_customer ON customer_id = ship_to
    UNION ALL
    SELECT 'line_item', item_id FROM order_lines ANTI JOIN dim_product USING (item_id)
    UNION ALL
    SELECT 'line_load', load_id FROM order_lines ANTI JOIN freight_loads USING (load_id)
    UNION ALL
    SELECT 'load_without_lines', load_id FROM freight_loads ANTI JOIN order_lines USING (load_id)
    UNION ALL
    SELECT 'product_commodity', commodity_id
    FROM stg_product_master ANTI JOIN dim_commodity USING (commodity_id)
    UNION ALL
    SELECT 'line_date', ship_date::VARCHAR
    FROM stg_sales_order_line ANTI JOIN calendar_days ON calendar_date = ship_date
)
SELECT *, count(*) AS row_count FROM orphans WHERE orphan_value IS NOT NULL GROUP BY ALL
