-- The freight facts that are dated within the calendar, with their periods.
SELECT l.*, calendar_year, calendar_month, fiscal_year, fiscal_quarter, fiscal_period
FROM fact_load_freight l
JOIN calendar_days ON calendar_date = load_date
