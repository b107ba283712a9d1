-- The sales facts that are dated within the calendar, with their periods.
SELECT s.*, calendar_year, calendar_month
FROM fact_sales_order_line s
JOIN calendar_days ON calendar_date = ship_date
