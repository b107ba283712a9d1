-- Contract-priced lines with their freight cost and their ship-to's truck record.
WITH lines AS (
    SELECT *, upper(trim(customer_id, ' ')) AS ship_to,
        sum(qty) OVER (PARTITION BY load_id) AS load_cases
    FROM fact_sales_order_line
), records AS (
    SELECT ship_to, count(*) AS total_loads,
        count(*) FILTER (band = 'Full') AS full_loads,
        count(*) FILTER (band = 'Partial') AS partial_loads,
        count(*) FILTER (band = 'Underutilized') AS underutilized_loads,
        avg(pallets) AS avg_pallets, min(pallets) AS min_pallets, max(pallets) AS max_pallets,
        ((2000 * full_loads + total_loads) // (2 * total_loads) * 0.1)::DECIMAL(4, 1)
            AS pct_full_loads
    FROM (SELECT DISTINCT ship_to, load_id FROM lines)
    JOIN fact_load_freight USING (load_id)
    GROUP BY ship_to
)
SELECT sales_id, load_id, item_id, ship_to, customer_hq_id, ship_date_key, qty, revenue, actual_fob,
    contract_fob, total_variance, pallets, cost, charged, band, mode_clean,
    cost / load_cases AS cost_per_case, cost_per_case * qty AS allocated_cost,
    records.* EXCLUDE (ship_to)
FROM lines
LEFT JOIN fact_load_freight USING (load_id)
LEFT JOIN records USING (ship_to)
WHERE no_match = 0
