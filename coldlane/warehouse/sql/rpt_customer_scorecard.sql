-- Each scored customer's all-time and recent results, health and ranks.
WITH months AS (
    SELECT *, max(make_date(calendar_year, calendar_month, 1)) OVER () AS latest,
        calendar_year = year(latest) AND month(latest) - calendar_month < 3 AS is_recent
    FROM calc_customer_performance
), customers AS (
    SELECT customer_key, customer_id, customer_hq_id, status_code, sum(revenue) AS revenue,
        sum(cases)::DECIMAL(28, 4) AS cases, sum(total_variance) AS total_variance,
        sum(allocated_margin) AS allocated_margin, sum(combined_margin) AS combined_margin,
        sum(load_count)::BIGINT AS load_count, sum(line_count)::BIGINT AS line_count,
        sum(negative_variance_lines)::BIGINT AS negative_variance_lines,
        sum(no_match_lines)::BIGINT AS no_match_lines, count(*) AS active_months,
        sum(revenue) / count(*) AS avg_monthly_revenue,
        sum(total_variance) / count(*) AS avg_monthly_variance,
        sum(revenue) FILTER (is_recent) AS recent_revenue,
        sum(total_variance) FILTER (is_recent) AS recent_variance,
        sum(combined_margin) FILTER (is_recent) AS recent_combined_margin
    FROM months
    SEMI JOIN dim_customer_status USING (status_code)
    GROUP BY ALL
), raised AS (
    SELECT secondary_id AS customer_id, count(*) AS exceptions, sum(financial_impact) AS impact
    FROM exc_master
    WHERE secondary_type = 'Customer'
    GROUP BY ALL
)
SELECT customers.*, ifnull(exceptions, 0) AS open_exceptions, ifnull(impact, 0) AS open_impact,
    CASE WHEN total_variance < 0 AND no_match_lines > 0 THEN 'Critical'
        WHEN total_variance < 0 OR no_match_lines > 0 THEN 'At_Risk'
        ELSE 'Healthy' END AS health_tier,
    rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
    rank() OVER (ORDER BY ifnull(total_variance, 0)) AS variance_rank
FROM customers
LEFT JOIN raised USING (customer_id)
