-- The days of each fiscal quarter, and the lines and loads dated on them.
WITH days AS (
    SELECT fiscal_year, fiscal_quarter,
        (SELECT count(*) FROM stg_sales_order_line WHERE ship_date = calendar_date) AS lines,
        (SELECT count(*) FROM stg_load_freight WHERE load_date = calendar_date) AS loads
    FROM calendar_days
)
SELECT fiscal_year, fiscal_quarter, count(*) AS calendar_days,
    count(*) FILTER (lines > 0) AS days_with_lines, count(*) FILTER (loads > 0) AS days_with_loads,
    count(*) FILTER ((lines > 0) <> (loads > 0)) AS one_sided_days,
    sum(lines)::BIGINT AS line_count, sum(loads)::BIGINT AS load_count
FROM days
GROUP BY ALL
