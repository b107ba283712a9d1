-- Truck fill per carrier and month.
SELECT carrier_key, carrier_id, calendar_year, calendar_month,
    count(*) AS load_count,
    count(*) FILTER (band = 'Full') AS full_loads,
    count(*) FILTER (band = 'Partial') AS partial_loads,
    count(*) FILTER (band = 'Underutilized') AS underutilized_loads,
    sum(pallets)::DECIMAL(20, 2) AS pallets,
    avg(pallets) AS avg_pallets,
    sum(greatest(24 - pallets, 0))::DECIMAL(20, 2) AS pallet_shortfall,
    avg(pallets / 24) AS avg_fill_rate,
    min(pallets / 24) AS min_fill_rate,
    max(pallets / 24) AS max_fill_rate,
    avg(underutilized) AS underutilization_rate,
    avg(1 - underutilized) AS utilization_rate
FROM calendar_loads
GROUP BY ALL
