-- One row per clean load.
SELECT load_id, carrier_key, carrier_id, strftime(load_date, '%Y%m%d')::INT AS load_date_key,
    load_date, warehouse, delivery_mode, mode_clean, freight_status, charged, cost, margin,
    margin_pct, pallets, band, negative_margin, underutilized, overfilled, unknown_mode, batch_id
FROM stg_load_freight
JOIN dim_carrier USING (carrier_id)
WHERE is_clean = 1 AND carrier_key > 0
