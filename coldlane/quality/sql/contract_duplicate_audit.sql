-- HQ and commodity pairs listed more than once, with all their sales.
WITH repeats AS (
    SELECT customer_hq_id, commodity_id, count(*) AS listings, min(contract_fob) AS lowest_fob,
        max(contract_fob) AS highest_fob,
        any_value(contract_fob) FILTER (is_clean = 1) AS applied_fob
    FROM stg_contract_pricing
    WHERE customer_hq_id || commodity_id IS NOT NULL
    GROUP BY ALL
    HAVING listings > 1
)
SELECT repeats.*, count(line_key) AS line_count,
    ifnull(sum((highest_fob::DECIMAL(38, 6) - lowest_fob) * qty), 0) AS exposure
FROM repeats
LEFT JOIN fact_sales_order_line USING (customer_hq_id, commodity_id)
GROUP BY ALL
