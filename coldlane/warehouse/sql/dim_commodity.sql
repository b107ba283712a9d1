-- One row per commodity, from its best record.
WITH tidied AS (
    SELECT commodity_id, trim(commodity_name, ' ') AS commodity_name,
        if(trim(commodity_group, ' ') <> '', trim(commodity_group, ' '), commodity_id)
            AS commodity_group,
        trim(commodity_category, ' ') AS commodity_category, seasonality_window,
        ifnull(active_flag = 'Y', false)::INT AS is_active
    FROM commodity_reference
), best AS (
    SELECT DISTINCT ON (commodity_id) *
    FROM tidied
    ORDER BY is_active DESC, commodity_name, commodity_group, commodity_category, seasonality_window
)
SELECT row_number() OVER (ORDER BY commodity_id) AS commodity_key, * FROM best
UNION ALL
SELECT -1, 'UNKNOWN', 'Unknown', 'UNKNOWN', 'UNKNOWN', NULL, 0
