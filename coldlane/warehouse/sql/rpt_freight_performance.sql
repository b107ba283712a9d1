-- Margin and truck fill per carrier and month, with a tier.
SELECT f.* EXCLUDE (charged, cost, margin, margin_pct), avg_fill_rate, min_fill_rate, max_fill_rate,
    pallet_shortfall, underutilization_rate, charged, cost, margin, margin_pct,
    CASE
        WHEN margin < 0 THEN 'Negative'
        WHEN margin >= 0.15 * charged AND f.underutilized_loads <= 0.20 * f.load_count THEN 'Strong'
        WHEN margin >= 0.05 * charged AND f.underutilized_loads <= 0.35 * f.load_count
            THEN 'Adequate'
        ELSE 'At_Risk'
    END AS performance_tier
FROM calc_freight_summary f
JOIN calc_load_utilization USING (carrier_key, calendar_year, calendar_month)
