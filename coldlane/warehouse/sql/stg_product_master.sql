-- Every item record, once per matching entry of the commodity and non-produce lists.
WITH listed AS (
    SELECT p.item_id,
        if(upper(trim(m.commodity_id, ' ')) <> 'UNKNOWN', trim(m.commodity_id, ' '), NULL)
            AS commodity_id,
        trim(item_description, ' ') AS item_description, item_category, pack_size,
        upper(trim(unit_of_measure, ' ')) AS unit_of_measure, organic_conventional_flag,
        active_flag,
        if(regexp_full_match(weight_per_case, ' *[+-]?(\d+\.?\d*|\.\d+) *'),
            try_cast(weight_per_case AS DECIMAL(10, 4)), NULL) AS weight_per_case,
        batch_id,
        n.item_id IS NOT NULL AS is_excluded
    FROM product_master p
    LEFT JOIN commodity_mapping m ON upper(trim(m.item_id, ' ')) = upper(trim(p.item_id, ' '))
    LEFT JOIN non_produce_items n ON upper(trim(n.item_id, ' ')) = upper(trim(p.item_id, ' '))
)
SELECT * EXCLUDE (is_excluded),
    count(*) OVER copies AS duplicate_count,
    row_number() OVER (copies ORDER BY commodity_id IS NULL, active_flag IS DISTINCT FROM 'Y',
        batch_id, commodity_id, item_description, item_category, pack_size, unit_of_measure,
        organic_conventional_flag, active_flag, weight_per_case) AS dedup_rank,
    (duplicate_count > 1)::INT AS duplicate_key,
    is_excluded::INT AS non_produce,
    (commodity_id IS NULL)::INT AS missing_commodity,
    (organic_conventional_flag IS NULL)::INT AS missing_organic_flag,
    (weight_per_case IS NULL)::INT AS missing_weight,
    ifnull(item_description = '', true)::INT AS missing_description,
    ifnull(unit_of_measure NOT IN ('CASE', 'LB', 'EACH', 'BOX', 'PALLET'), true)::INT
        AS unexpected_uom,
    ifnull(active_flag = 'N', true)::INT AS inactive,
    (item_id IS NOT NULL
        AND duplicate_key + non_produce + missing_commodity + missing_description = 0)::INT
        AS is_clean
FROM listed
WINDOW copies AS (PARTITION BY item_id)
