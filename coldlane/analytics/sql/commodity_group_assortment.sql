-- Listed and sold commodities and items per commodity group.
SELECT commodity_group, count(DISTINCT commodity_key) AS commodity_count,
    count(DISTINCT commodity_key) FILTER (line_key IS NOT NULL) AS sold_commodities,
    count(DISTINCT product_key) AS item_count,
    count(DISTINCT product_key) FILTER (line_key IS NOT NULL) AS sold_items,
    ifnull(sum(revenue), 0) AS revenue
FROM dim_commodity
LEFT JOIN dim_product USING (commodity_key)
LEFT JOIN fact_sales_order_line USING (product_key)
WHERE commodity_key > 0
GROUP BY ALL
