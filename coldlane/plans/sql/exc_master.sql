-- All exceptions in one log.
WITH found(exception_id, exception_type, severity, owner_domain, primary_id, primary_type,
    secondary_id, secondary_type, financial_impact, batch_id) AS (
    SELECT 'NFV-' || line_key, exception_type, severity, 'PRICING', sales_id, 'SalesOrderLine',
        customer_id, 'Customer', total_variance, batch_id
    FROM exc_negative_fob_variance
    UNION ALL
    SELECT 'MCP-' || line_key, exception_type, severity, 'CONTRACT_MANAGEMENT', sales_id,
        'SalesOrderLine', customer_id, 'Customer', NULL, batch_id
    FROM exc_missing_contract_pricing
    UNION ALL
    SELECT 'NFM-' || load_id, exception_type, severity, 'FREIGHT_OPERATIONS', load_id, 'Load',
        carrier_id, 'Carrier', margin, batch_id
    FROM exc_negative_freight_margin
    UNION ALL
    SELECT format('MAP-{}-{}', exception_type, ifnull(entity_id, '')), exception_type, severity,
        if(entity_type = 'ItemID', 'PRODUCT_MASTER', 'CUSTOMER_MASTER'), entity_id, entity_type,
        transaction_context, 'Transaction', NULL, batch_id
    FROM exc_missing_mappings
    UNION ALL
    SELECT format('DQ-{}-{}', exception_type, ifnull(entity_id, '')), exception_type, severity,
        'DATA_OPERATIONS', entity_id, entity_type, entity_detail, 'SourceRecord', NULL, batch_id
    FROM exc_data_quality
), guidance(exception_type, resolution_guidance) AS (
    VALUES
    ('MISSING_CONTRACT_PRICING',
        'Put a price for this HQ and commodity on the contract sheet, or correct the status.'),
    ('NEGATIVE_FOB_VARIANCE',
        'Find out who agreed to the lower price; if nobody did, bill the rest.'),
    ('NEGATIVE_FREIGHT_MARGIN',
        'Compare the carrier invoice with the quoted freight.'),
    ('MISSING_COMMODITY_MAPPING',
        'Give the item a commodity so that contracts can price it.'),
    ('MISSING_CUSTOMER_MAPPING',
        'Open the account in the master, or fix its id on the order.'),
    ('DUPLICATE_SALES_LINE_KEY',
        'Keep one copy of the line at source; until then none counts.'),
    ('INVALID_QUANTITY',
        'Enter the cases that shipped, or book the line as a credit.'),
    ('MISSING_LOAD_ID',
        'Record which truck carried the line.'),
    ('DUPLICATE_LOAD_ID',
        'Keep one bill for the load at source; until then none counts.'),
    ('DUPLICATE_CONTRACT_KEY',
        'Leave one price per HQ and commodity on the contract sheet.')
)
SELECT exception_id, exception_type, severity, owner_domain, resolution_guidance, primary_id,
    primary_type, secondary_id, secondary_type, financial_impact, 'OPEN' AS resolution_status,
    batch_id
FROM found
LEFT JOIN guidance USING (exception_type)
