-- Each commodity's sales in and out of its peak months.
WITH peaks AS (
    SELECT commodity_id,
        list_intersect([lower(trim(entry, ' ')) FOR entry IN string_split(seasonality_window, ',')],
            string_split('jan feb mar apr may jun jul aug sep oct nov dec', ' ')) AS months
    FROM dim_commodity
    WHERE commodity_key > 0
)
SELECT commodity_id,
    CASE WHEN list_contains(months, lower(strftime(ship_date, '%b'))) THEN 'Peak'
        WHEN len(months) > 0 THEN 'OffPeak' ELSE 'Unknown' END AS season,
    count(*) AS line_count, sum(qty)::DECIMAL(28, 4) AS cases, sum(revenue) AS revenue,
    sum(total_variance) AS total_variance, sum(revenue) / sum(qty) AS avg_actual_fob
FROM calendar_sales
LEFT JOIN peaks USING (commodity_id)
WHERE commodity_id IS NOT NULL
GROUP BY ALL
