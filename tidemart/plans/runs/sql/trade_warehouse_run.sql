WITH matched AS (
    SELECT d.id, d.seq, d.dt, d.data['order_id'] AS order_id, d.money['split_total_amount'] AS amount,
        EXISTS (SELECT 1 FROM payments p
            WHERE p.order_id = d.data['order_id'] AND p.ts BETWEEN d.ts - 5 AND d.ts + 900) AS paid
    FROM inserts d
    WHERE d.tbl = 'order_detail' AND d.id IS NOT NULL
        AND EXISTS (SELECT 1 FROM inserts o
            WHERE o.tbl = 'order_info' AND o.id = d.data['order_id'] AND abs(o.ts - d.ts) <= 5)
), facts AS (
    SELECT dt, order_id, amount, paid FROM matched QUALIFY seq = max(seq) OVER (PARTITION BY id)
    UNION ALL BY NAME SELECT dt, data['user_id'] AS cart_user FROM cart_adds WHERE ts IS NOT NULL
)
SELECT dt, count(DISTINCT cart_user) AS cart_user_ct, count(DISTINCT order_id) AS order_ct,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS order_amount, count(DISTINCT order_id) FILTER (paid) AS paid_order_ct,
    coalesce(sum(amount) FILTER (paid), 0)::DECIMAL(18, 2) AS paid_amount
FROM facts GROUP BY dt
