-- The totals of the monthly aggregates against those of the facts.
WITH totals(measure, fact_total, calc_total) AS (
    VALUES
    ('revenue',
        (SELECT ifnull(sum(revenue), 0)::DOUBLE FROM fact_sales_order_line WHERE customer_key > 0),
        (SELECT ifnull(sum(revenue), 0)::DOUBLE FROM calc_customer_performance)),
    ('fob_variance',
        (SELECT ifnull(sum(total_variance), 0) FROM fact_sales_order_line),
        (SELECT ifnull(sum(total_variance), 0) FROM calc_fob_variance_summary)),
    ('freight_margin',
        (SELECT ifnull(sum(margin), 0) FROM fact_load_freight),
        (SELECT ifnull(sum(margin), 0) FROM calc_freight_summary)),
    ('allocated_margin',
        (SELECT ifnull(sum(margin), 0) FROM fact_load_freight),
        (SELECT ifnull(sum(allocated_margin), 0) FROM calc_customer_performance))
)
SELECT *,
    if(abs(calc_total - fact_total) < 0.01
        OR measure = 'allocated_margin' AND calc_total < fact_total, 'PASS',
        'INVESTIGATE') AS status
FROM totals
