-- Each month with sales, compared with the one before.
WITH sold AS (
    SELECT calendar_year, calendar_month, fiscal_year, fiscal_quarter, fiscal_period,
        count(*) AS active_customers, sum(revenue) AS revenue, sum(cases)::DECIMAL(28, 4) AS cases,
        sum(total_variance) AS total_variance,
        sum(negative_variance_lines)::BIGINT AS negative_variance_lines,
        sum(no_match_lines)::BIGINT AS no_match_lines
    FROM calc_customer_performance
    JOIN calendar_days USING (calendar_year, calendar_month)
    WHERE day_of_month = 1
    GROUP BY ALL
), hauled AS (
    SELECT calendar_year, calendar_month,
        sum(COLUMNS(['charged', 'cost', 'margin']))::DECIMAL(28, 4),
        sum(margin) / nullif(sum(charged), 0) AS margin_pct,
        sum(negative_margin_loads)::BIGINT AS negative_margin_loads
    FROM calc_freight_summary
    GROUP BY ALL
), filled AS (
    SELECT calendar_year, calendar_month,
        sum(COLUMNS(['load_count', 'full_loads', 'partial_loads', 'underutilized_loads']))::BIGINT,
        sum(pallet_shortfall)::DECIMAL(20, 2) AS pallet_shortfall,
        avg(avg_fill_rate) AS avg_fill_rate,
        sum(underutilized_loads) / sum(load_count) AS underutilization_rate
    FROM calc_load_utilization
    GROUP BY ALL
)
SELECT *, ifnull(total_variance, 0) + ifnull(margin, 0) AS combined_margin,
    lag(revenue) OVER months AS prior_revenue,
    lag(total_variance) OVER months AS prior_variance,
    lag(margin) OVER months AS prior_margin,
    (revenue - prior_revenue) / nullif(abs(prior_revenue), 0) AS revenue_change,
    (total_variance - prior_variance) / nullif(abs(prior_variance), 0) AS variance_change
FROM sold
LEFT JOIN hauled USING (calendar_year, calendar_month)
LEFT JOIN filled USING (calendar_year, calendar_month)
WINDOW months AS (ORDER BY calendar_year, calendar_month)
