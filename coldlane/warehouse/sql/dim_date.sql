-- The calendar, with flags that look back from its latest day with a sales line.
WITH dated AS (
    SELECT *,
        (SELECT max(ship_date) FROM stg_sales_order_line
            WHERE year(ship_date) BETWEEN 2020 AND 2030)
            - calendar_date AS days_ago
    FROM calendar_days
)
SELECT * EXCLUDE (days_ago),
    ifnull(days_ago >= 0 AND year(calendar_date + days_ago::INT) = calendar_year, false)::INT
        AS is_ytd,
    ifnull(days_ago BETWEEN 0 AND 28, false)::INT AS is_rolling_4_weeks,
    ifnull(days_ago BETWEEN 0 AND 56, false)::INT AS is_rolling_8_weeks
FROM dated
UNION ALL
SELECT -1, NULL, -1, -1, -1, 'Unknown', -1, 'Unknown', -1, -1, -1, 0, 'Unknown', 'Unknown',
    -1, -1, -1, 0, 0, 0
