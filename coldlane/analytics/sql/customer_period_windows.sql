-- Known customers' sales in three periods that end on 2025-01-20.
SELECT customer_id, period_name, count(*) AS line_count, count(DISTINCT load_id) AS load_count,
    sum(qty)::DECIMAL(28, 4) AS cases, sum(revenue) AS revenue,
    sum(total_variance) AS total_variance
FROM fact_sales_order_line
JOIN (
    VALUES ('YTD', DATE '2025-01-01'), ('Rolling4Weeks', DATE '2024-12-23'),
        ('Rolling8Weeks', DATE '2024-11-25')
) periods(period_name, first_day) ON ship_date BETWEEN first_day AND DATE '2025-01-20'
WHERE customer_key > 0
GROUP BY ALL
