-- Loads that cost more than was charged.
SELECT 'NEGATIVE_FREIGHT_MARGIN' AS exception_type, 'HIGH' AS severity, load_id, carrier_id,
    warehouse, load_date, charged, cost, margin, margin_pct, pallets, band,
    CASE WHEN margin >= -100 THEN 'Low' WHEN margin >= -500 THEN 'Medium'
        WHEN margin >= -2000 THEN 'High' ELSE 'Critical' END AS impact_band,
    batch_id
FROM calendar_loads
WHERE margin < 0
