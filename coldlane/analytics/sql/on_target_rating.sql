-- Customers and loads rated by their share of priced lines at or above contract.
WITH lines(entity_type, entity_id, total_variance) AS (
    SELECT 'Customer', customer_id, total_variance FROM fact_sales_order_line WHERE customer_key > 0
    UNION ALL
    SELECT 'Load', load_id, total_variance FROM fact_sales_order_line
)
SELECT entity_type, entity_id, count(*) AS line_count, count(total_variance) AS matched_lines,
    count(*) FILTER (total_variance >= 0) AS on_target_lines,
    on_target_lines / nullif(matched_lines, 0) AS on_target_pct,
    CASE
        WHEN matched_lines = 0 THEN 'No Contract'
        WHEN on_target_lines >= 0.9 * matched_lines THEN 'Excellent'
        WHEN on_target_lines >= 0.7 * matched_lines THEN 'Good'
        WHEN on_target_lines >= 0.5 * matched_lines THEN 'Fair'
        ELSE 'Below Target'
    END AS rating
FROM lines
GROUP BY entity_type, entity_id
