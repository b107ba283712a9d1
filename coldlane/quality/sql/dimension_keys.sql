-- Every surrogate key of every dimension.
SELECT 'dim_customer_status' AS table_name, status_key AS member_key FROM dim_customer_status
UNION ALL SELECT 'dim_commodity', commodity_key FROM dim_commodity
UNION ALL SELECT 'dim_date', date_key FROM dim_date
UNION ALL SELECT 'dim_carrier', carrier_key FROM dim_carrier
UNION ALL SELECT 'dim_shipto', ship_to_key FROM dim_shipto
UNION ALL SELECT 'dim_product', product_key FROM dim_product
UNION ALL SELECT 'dim_customer', customer_key FROM dim_customer
