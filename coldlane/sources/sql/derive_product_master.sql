-- The items that the sales lines name, as a product master.
SELECT DISTINCT item_id, nullif(commodity_name, '') AS commodity_name,
    nullif(product_name, '') AS item_description, 'Y' AS active_flag
FROM order_lines
WHERE item_id <> ''
