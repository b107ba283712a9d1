-- Groups of ship-tos that share trucks: the lowest id spreads from load to load until it is stable.
WITH RECURSIVE stops AS (
    SELECT DISTINCT upper(trim(ship_to, ' ')) AS ship_to, load_id
    FROM order_lines
    WHERE ship_to IS NOT NULL AND load_id IS NOT NULL
), labels(ship_to, group_id) USING KEY (ship_to) AS (
    SELECT DISTINCT ship_to, ship_to FROM stops
    UNION ALL
    SELECT ship_to, min(offered)
    FROM (SELECT load_id, min(group_id) AS offered
        FROM labels JOIN stops USING (ship_to) GROUP BY 1)
    JOIN stops USING (load_id)
    JOIN recurring.labels known USING (ship_to)
    WHERE offered < known.group_id
    GROUP BY ship_to
)
SELECT DISTINCT ship_to, group_id, count(DISTINCT ship_to) OVER whole_group AS group_size,
    count(DISTINCT load_id) OVER whole_group AS group_loads,
    count(*) OVER (PARTITION BY ship_to) AS own_loads
FROM labels
JOIN stops USING (ship_to)
WINDOW whole_group AS (PARTITION BY group_id)
