-- Lines for unknown locations, and rules that end before they start.
SELECT 'MISSING_SHIPTO_MAPPING' AS exception_type, 'MEDIUM' AS severity,
    'CUSTOMER_MASTER' AS owner_domain, ship_to AS entity_id, sales_id AS transaction_context,
    batch_id
FROM order_lines
ANTI JOIN shipto_reference ON ship_to_id = ship_to
WHERE ship_to <> 'UNKNOWN'
UNION ALL
SELECT 'INVERTED_CONTRACT_DATE', 'HIGH', 'DATA_OPERATIONS', contract_price_key, NULL, batch_id
FROM dated_contract_staging
WHERE inverted_dates = 1
