-- Lines sold below contract price.
SELECT 'NEGATIVE_FOB_VARIANCE' AS exception_type, 'HIGH' AS severity, line_key, sales_id, load_id,
    s.item_id, s.customer_id, customer_name, s.status_code, item_description, ship_date, qty,
    revenue, actual_fob, contract_fob, variance_per_case, total_variance,
    CASE WHEN total_variance >= -100 THEN 'Low' WHEN total_variance >= -1000 THEN 'Medium'
        WHEN total_variance >= -10000 THEN 'High' ELSE 'Critical' END AS impact_band,
    batch_id
FROM calendar_sales s
JOIN dim_customer USING (customer_key)
JOIN dim_product USING (product_key)
WHERE total_variance < 0
