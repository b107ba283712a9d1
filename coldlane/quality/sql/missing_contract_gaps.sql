-- Contract customers' unpriced sales per HQ and commodity.
SELECT customer_hq_id, commodity_id, count(*) AS exception_count,
    count(DISTINCT customer_id) AS customer_count, sum(revenue) AS unpriced_revenue,
    sum(revenue) / sum(qty) AS avg_actual_fob, max(ship_date) AS last_ship_date
FROM fact_sales_order_line
SEMI JOIN exc_missing_contract_pricing USING (sales_id, load_id, item_id)
GROUP BY ALL
