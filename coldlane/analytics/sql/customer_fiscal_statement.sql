-- Each customer's months without gaps, with fiscal year-to-date, prior-year and recent figures.
WITH sold AS (
    SELECT *, make_date(calendar_year, calendar_month, 1) AS month FROM calc_customer_performance
),
periods AS (
    SELECT customer_key,
        unnest(generate_series(min(month), (SELECT max(month) FROM sold), INTERVAL 1 MONTH))::DATE
            AS month
    FROM sold
    GROUP BY customer_key
),
gapless AS (
    SELECT customer_key, month, month + INTERVAL 3 MONTH AS fiscal, coalesce(revenue, 0) AS revenue,
        coalesce(total_variance, 0) AS total_variance,
        coalesce(combined_margin, 0) AS combined_margin,
        coalesce(negative_variance_lines, 0) AS undercut, coalesce(no_match_lines, 0) AS unmatched
    FROM periods LEFT JOIN sold USING (customer_key, month)
)
SELECT customer_key, customer_id, customer_name, customer_hq_name, customer_region,
    customer_segment, year(month)::INT AS calendar_year, month(month)::INT AS calendar_month,
    year(fiscal)::INT AS fiscal_year, quarter(fiscal)::INT AS fiscal_quarter,
    month(fiscal)::INT AS fiscal_period, revenue, total_variance, combined_margin,
    sum(revenue) OVER to_date AS fytd_revenue, sum(total_variance) OVER to_date AS fytd_variance,
    sum(combined_margin) OVER to_date AS fytd_combined_margin,
    lag(revenue) OVER (PARTITION BY customer_key, month(month) ORDER BY month)
        AS prior_year_revenue,
    (sum(undercut) OVER recent)::BIGINT AS recent_negative_variance_lines,
    (sum(unmatched) OVER recent)::BIGINT AS recent_no_match_lines
FROM gapless JOIN dim_customer USING (customer_key)
WINDOW to_date AS (PARTITION BY customer_key, year(fiscal) ORDER BY month),
    recent AS (PARTITION BY customer_key, year(month) ORDER BY month(month) RANGE 2 PRECEDING)
