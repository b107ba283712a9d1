-- Lines and variance per customer, month and tier of the dated rules.
WITH months AS (
    SELECT customer_key, date_trunc('month', fact.ship_date) AS month, count(*) AS line_count,
        count(*) FILTER (tier_number = 1) AS tier1_lines,
        count(*) FILTER (tier_number = 2) AS tier2_lines,
        count(*) FILTER (tier_number = 3) AS tier3_lines,
        count(*) FILTER (tier_number = 4) AS no_match_lines,
        sum(dated.total_variance) FILTER (tier_number = 1) AS tier1_variance,
        sum(dated.total_variance) FILTER (tier_number = 2) AS tier2_variance,
        sum(dated.total_variance) FILTER (tier_number = 3) AS tier3_variance,
        sum(dated.total_variance) AS total_variance, sum(fact.revenue) AS revenue,
        coalesce(sum(fact.revenue) FILTER (tier_number = 4), 0) AS unmatched_revenue
    FROM fact_sales_order_line AS fact
    JOIN contract_match_dated AS dated USING (sales_id, load_id, item_id)
    WHERE year(fact.ship_date) BETWEEN 2020 AND 2030 AND customer_key <> -1 AND product_key <> -1
    GROUP BY ALL
)
SELECT customer_key, customer_id, customer_name, customer_hq_id, status_code,
    year(month)::INT AS calendar_year, month(month)::INT AS calendar_month,
    year(month + INTERVAL 3 MONTH)::INT AS fiscal_year,
    quarter(month + INTERVAL 3 MONTH)::INT AS fiscal_quarter,
    month(month + INTERVAL 3 MONTH)::INT AS fiscal_period, months.* EXCLUDE (customer_key, month)
FROM months JOIN dim_customer USING (customer_key)
