-- Staged lines counted under each of three attributes.
SELECT attribute, attribute_value, count(*) AS row_count, sum(is_clean)::BIGINT AS clean_rows,
    sum(duplicate_key)::BIGINT AS duplicate_rows,
    sum(invalid_quantity)::BIGINT AS invalid_quantity_rows,
    sum(missing_load_id)::BIGINT AS missing_load_rows,
    sum(revenue) FILTER (is_clean = 1) AS clean_revenue
FROM (
    SELECT *, unnest(['is_clean', 'mode_of_delivery', 'customer_program_status']) AS attribute,
        unnest([is_clean::VARCHAR, mode_of_delivery, customer_program_status]) AS attribute_value
    FROM stg_sales_order_line
)
GROUP BY ALL
