-- The variance detail rolled up the commodity hierarchy per fiscal quarter.
SELECT fiscal_year, fiscal_quarter,
    CASE WHEN grouping(commodity_id) = 0 THEN 'commodity'
        WHEN grouping(commodity_group) = 0 THEN 'group'
        WHEN grouping(commodity_category) = 0 THEN 'category' ELSE 'total' END AS rollup_level,
    commodity_category, commodity_group, commodity_id, sum(line_count)::BIGINT AS line_count,
    count(DISTINCT customer_key) AS customer_count, sum(cases)::DECIMAL(28, 4) AS cases,
    sum(revenue) AS revenue, sum(total_variance) AS total_variance
FROM rpt_fob_variance_detail
JOIN calendar_days USING (calendar_year, calendar_month)
WHERE day_of_month = 1
GROUP BY fiscal_year, fiscal_quarter, ROLLUP (commodity_category, commodity_group, commodity_id)
