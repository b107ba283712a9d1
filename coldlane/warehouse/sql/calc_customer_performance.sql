-- Revenue, variance and allocated freight per known customer and month.
WITH sold AS (
    SELECT customer_key, s.customer_id, s.customer_hq_id, s.status_code, status_label,
        calendar_year, calendar_month,
        count(*) AS line_count,
        count(DISTINCT load_id) AS load_count,
        count(*) FILTER (negative_variance = 1) AS negative_variance_lines,
        count(*) FILTER (no_match = 1) AS no_match_lines,
        sum(qty)::DECIMAL(28, 4) AS cases,
        sum(revenue) AS revenue,
        sum(total_variance) AS total_variance
    FROM calendar_sales s
    JOIN dim_customer USING (customer_key)
    JOIN dim_customer_status USING (status_key)
    WHERE customer_key > 0
    GROUP BY ALL
), hauled AS (
    SELECT customer_id, calendar_year, calendar_month, sum(allocated_margin) AS allocated_margin,
        sum(allocated_charged) AS allocated_charged
    FROM freight_allocation
    GROUP BY ALL
)
SELECT sold.*, total_variance / cases AS variance_per_case, allocated_margin, allocated_charged,
    if(allocated_charged > 0, allocated_margin / allocated_charged, NULL) AS allocated_margin_pct,
    list_sum([total_variance::DOUBLE, allocated_margin]) AS combined_margin
FROM sold
LEFT JOIN hauled USING (customer_id, calendar_year, calendar_month)
