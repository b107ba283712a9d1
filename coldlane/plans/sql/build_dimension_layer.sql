-- The gate of the dimension layer.
SELECT table_name, count(*) AS row_count, count(DISTINCT member_key) AS distinct_keys,
    min(member_key) AS min_key, max(member_key) AS max_key,
    if(min_key = -1 AND row_count > 1 AND distinct_keys = row_count, 'PASS', 'INVESTIGATE')
        AS status
FROM dimension_keys
GROUP BY table_name
