-- Pallets per load for each HQ and month.
WITH riders AS (
    SELECT load_id, customer_hq_id, count(*) OVER (PARTITION BY load_id) AS hqs
    FROM fact_sales_order_line
    WHERE customer_hq_id IS NOT NULL
    GROUP BY load_id, customer_hq_id
)
SELECT customer_hq_id, calendar_year, calendar_month, count(*) AS load_count,
    count(*) FILTER (hqs > 1) AS shared_loads, sum(pallets)::DECIMAL(20, 2) AS pallets,
    avg(pallets) AS avg_pallets
FROM calendar_loads
JOIN riders USING (load_id)
GROUP BY ALL
