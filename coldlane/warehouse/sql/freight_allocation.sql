-- Each known customer's part of a load's freight, by its share of all the load's cases.
WITH customers AS (
    SELECT load_id, customer_id, calendar_year, calendar_month,
        sum(qty)::DECIMAL(28, 4) AS customer_cases
    FROM calendar_sales
    WHERE customer_key > 0
    GROUP BY ALL
), loads AS (
    SELECT load_id, sum(qty)::DECIMAL(28, 4) AS load_cases FROM fact_sales_order_line GROUP BY ALL
)
SELECT customers.*, load_cases, customer_cases / load_cases AS case_share,
    margin * case_share AS allocated_margin, charged * case_share AS allocated_charged
FROM customers
JOIN loads USING (load_id)
JOIN fact_load_freight USING (load_id)
