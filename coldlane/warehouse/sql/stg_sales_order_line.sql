-- Every sales line, typed and flagged.
WITH typed AS (
    SELECT sales_id, load_id, item_id, ship_to AS customer_id, hq_name, customer_program_status,
        mode_of_delivery,
        if(regexp_full_match(check_out, ' *\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d\d *')
                AND check_out NOT LIKE '%/0000 %' AND check_out NOT LIKE '% 24:%',
            try_strptime(trim(check_out, ' '), '%m/%d/%Y %H:%M')::DATE, NULL) AS ship_date,
        qty, price,
        coalesce(if(regexp_full_match(fob_post_adj, ' *[+-]?(\d+\.?\d*|\.\d+) *'),
            try_cast(fob_post_adj AS DECIMAL(18, 6)), NULL), price) AS actual_fob,
        if(qty > 0, actual_fob::DECIMAL(38, 6) * qty, NULL) AS revenue,
        batch_id
    FROM order_lines
)
SELECT
    ifnull(sales_id, 'NULL') || '|' || ifnull(load_id, 'NULL') || '|' || ifnull(item_id, 'NULL')
        AS line_key,
    * EXCLUDE (batch_id),
    count(*) OVER copies AS duplicate_count,
    row_number() OVER (copies ORDER BY revenue IS NULL OR ship_date IS NULL, batch_id, customer_id,
        hq_name, customer_program_status, mode_of_delivery, ship_date, qty, price, actual_fob)
        AS dedup_rank,
    (duplicate_count > 1)::INT AS duplicate_key,
    ifnull(qty <= 0, true)::INT AS invalid_quantity,
    (load_id IS NULL)::INT AS missing_load_id,
    (customer_id IS NULL)::INT AS missing_customer_id,
    (hq_name IS NULL)::INT AS missing_hq_name,
    (item_id IS NULL)::INT AS missing_item_id,
    (ship_date IS NULL)::INT AS missing_ship_date,
    (actual_fob IS NULL)::INT AS missing_actual_fob,
    (revenue IS NULL)::INT AS missing_revenue,
    ifnull(revenue < 0, false)::INT AS negative_revenue,
    ifnull(upper(trim(customer_program_status, ' ')) NOT IN ('CONTRACT', 'COMMIT', 'OPEN MARKET'),
        true)::INT AS invalid_status,
    (sales_id IS NOT NULL AND duplicate_key + invalid_quantity + missing_load_id
        + missing_customer_id + missing_hq_name + missing_item_id + missing_ship_date
        + missing_actual_fob + missing_revenue = 0)::INT AS is_clean,
    batch_id
FROM typed
WINDOW copies AS (PARTITION BY sales_id, load_id, item_id)
