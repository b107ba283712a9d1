-- Every day of the reporting calendar. A fiscal date lies three months ahead of the calendar's.
SELECT strftime(day, '%Y%m%d')::INT AS date_key,
    day::DATE AS calendar_date,
    year(day)::INT AS calendar_year,
    quarter(day)::INT AS calendar_quarter,
    month(day)::INT AS calendar_month,
    monthname(day) AS month_name,
    (isodow(day) % 7)::INT AS day_of_week,
    dayname(day) AS day_name,
    dayofmonth(day)::INT AS day_of_month,
    dayofyear(day)::INT AS day_of_year,
    week(day)::INT AS week_of_year,
    (isodow(day) > 5)::INT AS is_weekend,
    format('{}-{:02d}', calendar_year, calendar_month) AS year_month_label,
    format('Q{} {}', calendar_quarter, calendar_year) AS quarter_label,
    year(day + INTERVAL 3 MONTH)::INT AS fiscal_year,
    quarter(day + INTERVAL 3 MONTH)::INT AS fiscal_quarter,
    month(day + INTERVAL 3 MONTH)::INT AS fiscal_period
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) days(day)
