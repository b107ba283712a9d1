-- Items without a commodity, and lines of accounts that the master lacks.
SELECT 'MISSING_COMMODITY_MAPPING' AS exception_type, 'MEDIUM' AS severity, item_id AS entity_id,
    'ItemID' AS entity_type, item_description AS entity_description,
    NULL::VARCHAR AS transaction_context, batch_id
FROM stg_product_master
WHERE missing_commodity = 1
UNION ALL
SELECT 'MISSING_CUSTOMER_MAPPING', 'HIGH', ship_to, 'CustomerID', NULL, sales_id, batch_id
FROM order_lines
ANTI JOIN dim_customer ON customer_id = ship_to
WHERE ship_to IS NOT NULL
