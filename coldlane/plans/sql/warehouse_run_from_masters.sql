-- The control totals of every table from staging to reports.
WITH totals(table_name, phase, row_count, revenue_sum, variance_sum) AS (
    SELECT 'stg_sales_order_line', 3, count(*), sum(revenue), NULL
        FROM stg_sales_order_line
    UNION ALL SELECT 'stg_load_freight', 3, count(*), NULL, NULL FROM stg_load_freight
    UNION ALL SELECT 'stg_contract_pricing', 3, count(*), NULL, NULL FROM stg_contract_pricing
    UNION ALL SELECT 'stg_product_master', 3, count(*), NULL, NULL FROM stg_product_master
    UNION ALL SELECT 'stg_customer_reference', 3, count(*), NULL, NULL FROM stg_customer_reference
    UNION ALL SELECT 'dim_customer', 4, count(*), NULL, NULL FROM dim_customer
    UNION ALL SELECT 'dim_shipto', 4, count(*), NULL, NULL FROM dim_shipto
    UNION ALL SELECT 'dim_carrier', 4, count(*), NULL, NULL FROM dim_carrier
    UNION ALL SELECT 'dim_date', 4, count(*), NULL, NULL FROM dim_date
    UNION ALL SELECT 'dim_commodity', 4, count(*), NULL, NULL FROM dim_commodity
    UNION ALL SELECT 'dim_product', 4, count(*), NULL, NULL FROM dim_product
    UNION ALL SELECT 'dim_customer_status', 4, count(*), NULL, NULL FROM dim_customer_status
    UNION ALL SELECT 'fact_sales_order_line', 5, count(*), sum(revenue), sum(total_variance)
        FROM fact_sales_order_line
    UNION ALL SELECT 'fact_load_freight', 5, count(*), NULL, NULL FROM fact_load_freight
    UNION ALL SELECT 'fact_contract_price', 5, count(*), NULL, NULL FROM fact_contract_price
    UNION ALL SELECT 'calc_fob_variance_summary', 6, count(*), sum(revenue), sum(total_variance)
        FROM calc_fob_variance_summary
    UNION ALL SELECT 'calc_customer_performance', 6, count(*), sum(revenue), sum(total_variance)
        FROM calc_customer_performance
    UNION ALL SELECT 'calc_freight_summary', 6, count(*), NULL, NULL FROM calc_freight_summary
    UNION ALL SELECT 'calc_load_utilization', 6, count(*), NULL, NULL FROM calc_load_utilization
    UNION ALL SELECT 'exc_missing_contract_pricing', 7, count(*), sum(revenue), NULL
        FROM exc_missing_contract_pricing
    UNION ALL SELECT 'exc_negative_fob_variance', 7, count(*), sum(revenue), sum(total_variance)
        FROM exc_negative_fob_variance
    UNION ALL SELECT 'exc_negative_freight_margin', 7, count(*), NULL, NULL
        FROM exc_negative_freight_margin
    UNION ALL SELECT 'exc_missing_mappings', 7, count(*), NULL, NULL FROM exc_missing_mappings
    UNION ALL SELECT 'exc_data_quality', 7, count(*), NULL, NULL FROM exc_data_quality
    UNION ALL SELECT 'exc_master', 7, count(*), NULL, NULL FROM exc_master
    UNION ALL SELECT table_name, 8, row_count, revenue_sum, variance_sum FROM export_reports
)
SELECT * FROM totals
