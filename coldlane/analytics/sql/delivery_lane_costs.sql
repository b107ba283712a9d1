-- Delivered loads per warehouse and ship-to, with the ship-to's share of their cost and margin.
WITH stops AS (
    SELECT load_id, customer_id, customer_key, sum(qty) AS qty, sum(revenue) AS revenue,
        sum(qty)::DOUBLE / sum(sum(qty)) OVER truck AS share, count(*) OVER truck > 1 AS is_shared
    FROM fact_sales_order_line
    GROUP BY load_id, customer_id, customer_key
    WINDOW truck AS (PARTITION BY load_id)
)
SELECT warehouse, stops.customer_id, customer_hq_name, ship_to_name, city, state_province,
    count(*) AS load_count, count(*) FILTER (band = 'Full') AS full_loads,
    count(*) FILTER (band = 'Underutilized') AS underutilized_loads,
    count(*) FILTER (is_shared) AS shared_loads, avg(pallets) AS avg_pallets,
    sum(qty)::DECIMAL(28, 4) AS cases, sum(revenue) AS revenue,
    sum(share * cost) AS allocated_cost, sum(share * margin) AS allocated_margin,
    sum(share * cost) / sum(qty) AS cost_per_case
FROM stops
JOIN fact_load_freight USING (load_id)
JOIN dim_customer USING (customer_key)
LEFT JOIN dim_shipto ON ship_to_id = stops.customer_id AND ship_to_key <> -1
WHERE delivery_mode = 'DLV'
GROUP BY ALL
