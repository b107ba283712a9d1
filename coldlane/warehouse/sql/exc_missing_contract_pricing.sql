-- Contract customers' lines without a contract price.
SELECT 'MISSING_CONTRACT_PRICING' AS exception_type, 'HIGH' AS severity, line_key, sales_id,
    load_id,
    item_id, customer_key, s.customer_id, customer_name, s.customer_hq_id, ship_date_key, qty,
    revenue, actual_fob, batch_id
FROM fact_sales_order_line s
JOIN dim_customer USING (customer_key)
WHERE no_match = 1 AND s.status_code = 'CONTRACT'
