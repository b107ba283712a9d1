-- Loads with a freight loss or fewer than 24 pallets.
SELECT load_id, carrier_id, warehouse, load_date, mode_clean, margin, pallets, band,
    if(negative_margin = 1, 'Freight Loss', NULL) AS freight_exception,
    (pallets < 24)::INT AS below_target,
    greatest(24 - pallets, 0)::DECIMAL(20, 2) AS pallet_shortfall
FROM fact_load_freight
WHERE negative_margin = 1 OR pallets < 24
