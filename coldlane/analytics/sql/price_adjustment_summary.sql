-- Gross and net revenue of clean lines per HQ and month.
SELECT hq_name, calendar_year, calendar_month, count(*) AS line_count,
    count(*) FILTER (actual_fob < price) AS lowered_lines,
    count(*) FILTER (actual_fob > price) AS raised_lines,
    sum(price::DECIMAL(38, 6) * qty) AS gross_revenue,
    sum((actual_fob::DECIMAL(38, 6) - price) * qty) AS adjustment_amount,
    sum(revenue) AS net_revenue
FROM stg_sales_order_line
JOIN calendar_days ON calendar_date = ship_date
WHERE is_clean = 1 AND price IS NOT NULL
GROUP BY ALL
