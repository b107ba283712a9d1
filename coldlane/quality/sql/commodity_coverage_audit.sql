-- Staged items per commodity and per unit of measure.
SELECT attribute, attribute_value, count(*) AS row_count, count(DISTINCT item_id) AS item_count,
    sum(missing_commodity)::BIGINT AS unmapped_rows, sum(non_produce)::BIGINT AS non_produce_rows,
    sum(unexpected_uom)::BIGINT AS unexpected_uom_rows, sum(is_clean)::BIGINT AS clean_rows
FROM (
    SELECT *, unnest(['commodity_id', 'unit_of_measure']) AS attribute,
        unnest([commodity_id, unit_of_measure]) AS attribute_value
    FROM stg_product_master
)
GROUP BY ALL
