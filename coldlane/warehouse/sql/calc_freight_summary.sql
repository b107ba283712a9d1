-- Loads, pallets and freight money per carrier and month.
SELECT carrier_key, carrier_id, calendar_year, calendar_month, fiscal_year, fiscal_quarter,
    fiscal_period,
    count(*) AS load_count,
    count(*) FILTER (band = 'Full') AS full_loads,
    count(*) FILTER (band = 'Partial') AS partial_loads,
    count(*) FILTER (band = 'Underutilized') AS underutilized_loads,
    count(*) FILTER (margin < 0) AS negative_margin_loads,
    sum(pallets)::DECIMAL(20, 2) AS pallets,
    avg(pallets) AS avg_pallets,
    avg((pallets >= 18)::INT) AS utilization_rate,
    sum(charged)::DECIMAL(28, 4) AS charged,
    sum(cost)::DECIMAL(28, 4) AS cost,
    sum(margin)::DECIMAL(28, 4) AS margin,
    sum(margin) / nullif(sum(charged), 0) AS margin_pct
FROM calendar_loads
GROUP BY ALL
