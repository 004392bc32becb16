WITH paid AS (
    SELECT p.dt, p.data['payment_type'] AS code, p.order_id, p.data['user_id'] AS user_id,
        coalesce(v.money['split_total_amount'], 0) AS amount
    FROM feed v JOIN payments p ON p.order_id = v.data['order_id'] AND p.ts BETWEEN v.ts - 900 AND v.ts + 5
    WHERE v.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY p.seq DESC, v.seq DESC) = 1
)
SELECT dt, code AS payment_type_code, info.dic_name AS payment_type_name, count(*) AS line_ct,
    count(DISTINCT order_id) AS order_ct, count(DISTINCT user_id) AS payer_ct,
    sum(amount)::DECIMAL(18, 2) AS paid_amount
FROM paid LEFT JOIN dim_base_dic ON rowkey = code GROUP BY ALL
