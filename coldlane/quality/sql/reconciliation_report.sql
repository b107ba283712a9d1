-- The eight end-to-end checks. Those without a rule of their own pass when both counts are equal.
WITH checks(check_name, input_count, output_count) AS (
    VALUES
    ('raw_to_staging_sales',
        (SELECT count(*) FROM order_lines), (SELECT count(*) FROM stg_sales_order_line)),
    ('raw_to_staging_freight',
        (SELECT count(*) FROM freight_loads), (SELECT count(*) FROM stg_load_freight)),
    ('staging_to_fact_sales',
        (SELECT count(*) FROM stg_sales_order_line
            WHERE is_clean = 1 AND upper(trim(item_id, ' ')) NOT IN (
                SELECT upper(trim(item_id, ' ')) FROM stg_product_master WHERE non_produce = 1)),
        (SELECT count(*) FROM fact_sales_order_line)),
    ('staging_to_fact_freight',
        (SELECT count(*) FROM freight_fact_with_suspects),
        (SELECT count(*) FROM fact_load_freight)),
    ('default_members', 7, (SELECT count(*) FROM dimension_keys WHERE member_key = -1)),
    ('revenue', NULL, NULL),
    ('exceptions_populated',
        (SELECT count(*) FROM fact_sales_order_line), (SELECT count(*) FROM exc_master)),
    ('excess_profit',
        (SELECT count(total_variance) FROM fact_sales_order_line),
        (SELECT count(*) FROM fact_sales_order_line WHERE excess_sales_profit <> total_variance))
)
SELECT *, if(CASE check_name
    WHEN 'revenue' THEN 0.01 > abs(
        (SELECT ifnull(sum(revenue), 0) FROM fact_sales_order_line WHERE customer_key > 0)
        - (SELECT ifnull(sum(revenue), 0) FROM calc_customer_performance))
    WHEN 'exceptions_populated' THEN output_count > 0
    WHEN 'excess_profit' THEN output_count = 0
    ELSE input_count = output_count
END, 'PASS', 'INVESTIGATE') AS status
FROM checks
