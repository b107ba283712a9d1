-- Sales and freight side by side per load.
SELECT load_id,
    CASE WHEN carrier_key IS NULL THEN 'SalesOnly' WHEN count(line_key) = 0 THEN 'FreightOnly'
        ELSE 'Both' END AS coverage,
    carrier_id, mode_clean, pallets, cost, margin, count(line_key) AS line_count,
    count(DISTINCT customer_id) AS customer_count, sum(qty)::DECIMAL(28, 4) AS cases,
    sum(revenue) AS revenue, sum(total_variance) AS total_variance,
    cost / sum(qty) AS cost_per_case, list_sum([sum(total_variance), margin]) AS combined_margin
FROM fact_sales_order_line
FULL JOIN fact_load_freight USING (load_id)
GROUP BY load_id, carrier_key, carrier_id, mode_clean, pallets, cost, margin
