-- One row per staged row and broken rule.
WITH lines AS (
    SELECT *, if(sales_id IS NULL, line_key[5:], line_key) AS detail FROM stg_sales_order_line
)
SELECT 'DUPLICATE_SALES_LINE_KEY' AS exception_type, 'HIGH' AS severity, sales_id AS entity_id,
    'SalesOrderLine' AS entity_type, detail AS entity_detail, duplicate_count, batch_id
FROM lines WHERE duplicate_key = 1
UNION ALL
SELECT 'INVALID_QUANTITY', 'HIGH', sales_id, 'SalesOrderLine', detail, NULL, batch_id
FROM lines WHERE invalid_quantity = 1
UNION ALL
SELECT 'MISSING_LOAD_ID', 'HIGH', sales_id, 'SalesOrderLine', detail, NULL, batch_id
FROM lines WHERE missing_load_id = 1
UNION ALL
SELECT 'DUPLICATE_LOAD_ID', 'HIGH', load_id, 'LoadFreight', load_id, duplicate_count, batch_id
FROM stg_load_freight WHERE duplicate_key = 1
UNION ALL
SELECT 'DUPLICATE_CONTRACT_KEY', 'HIGH', contract_price_key, 'ContractPricing', contract_price_key,
    duplicate_count, batch_id
FROM stg_contract_pricing WHERE duplicate_key = 1
