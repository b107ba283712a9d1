-- Dimension members that lack something, with their sales.
SELECT finding, customer_key AS member_key, c.customer_id AS member_id,
    if(finding = 'status_defaulted', c.status_code, customer_hq_name) AS recorded_value,
    count(line_key) AS line_count, ifnull(sum(revenue), 0) AS revenue
FROM (
    SELECT *, if(status_defaulted = 1, 'status_defaulted', 'contract_without_hq') AS finding
    FROM dim_customer
    WHERE status_defaulted + contract_without_hq > 0
) c
LEFT JOIN fact_sales_order_line USING (customer_key)
GROUP BY ALL
UNION ALL
SELECT 'commodity_defaulted', product_key, p.item_id, p.commodity_id, count(line_key),
    ifnull(sum(revenue), 0)
FROM dim_product p
LEFT JOIN fact_sales_order_line USING (product_key)
WHERE commodity_defaulted = 1
GROUP BY ALL
