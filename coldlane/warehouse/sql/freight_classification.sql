-- Every load with the mode that its lines give it, its billing status, margin and band.
WITH modes AS (
    SELECT load_id, min(upper(trim(mode_of_delivery, ' '))) AS delivery_mode
    FROM order_lines
    WHERE upper(trim(mode_of_delivery, ' ')) IN ('DLV', 'PUP')
    GROUP BY load_id
)
SELECT load_id, carrier_name AS carrier_id, warehouse,
    if(ltrim(ship_date, ' ') LIKE '0000%', NULL,
        try_cast(regexp_extract(ship_date, '^ *(\d{4}-\d{1,2}-\d{1,2})( |$)', 1) AS DATE))
        AS load_date,
    try_cast(regexp_replace(load_shipping_charged, '[^0-9.]', '', 'g') AS DECIMAL(18, 4))
        AS charged,
    try_cast(regexp_replace(load_shipping_cost, '[^0-9.]', '', 'g') AS DECIMAL(18, 4)) AS cost,
    load_pallets AS pallets,
    delivery_mode,
    CASE delivery_mode WHEN 'DLV' THEN 'Delivered' WHEN 'PUP' THEN 'FOB' ELSE 'Unknown' END
        AS mode_clean,
    CASE
        WHEN charged IS NULL THEN 'Missing (Null)'
        WHEN delivery_mode IS NULL THEN 'Review'
        WHEN charged = 0 THEN if(delivery_mode = 'PUP', 'Valid Zero (FOB)', 'Missing Freight (DLV)')
        ELSE if(delivery_mode = 'PUP', 'FOB with Freight (Review)', 'Freight Charged (DLV)')
    END AS freight_status,
    if(mode_clean = 'FOB' OR charged = 0, NULL, charged - cost)::DECIMAL(18, 4) AS margin,
    margin / charged AS margin_pct,
    pallets / 24 AS fill_rate,
    CASE WHEN pallets >= 22 THEN 'Full' WHEN pallets >= 18 THEN 'Partial'
        WHEN pallets < 18 THEN 'Underutilized' ELSE 'UNKNOWN' END AS band,
    batch_id
FROM freight_loads
LEFT JOIN modes USING (load_id)
