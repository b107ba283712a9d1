-- Sales per HQ, month and result against contract.
SELECT customer_hq_id, calendar_year, calendar_month,
    CASE sign(total_variance) WHEN -1 THEN 'Unfavorable' WHEN 0 THEN 'At Contract'
        WHEN 1 THEN 'Favorable' ELSE 'No Contract Match' END AS pricing_result,
    count(*) AS line_count, sum(qty)::DECIMAL(28, 4) AS cases, sum(revenue) AS revenue,
    sum(total_variance) AS total_variance
FROM calendar_sales
GROUP BY ALL
