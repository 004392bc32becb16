WITH sold AS (
    SELECT order_id, count(*) AS n, sum(money['split_total_amount']) AS total FROM order_lines GROUP BY order_id
), paid AS (
    SELECT order_id, count(*) AS n, sum(money['total_amount']) AS total
    FROM (FROM payments WHERE id IS NOT NULL AND ts IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id))
    GROUP BY order_id
), balances AS (
    SELECT id AS order_id, coalesce(money['total_amount'], 0)::DECIMAL(18, 2) AS total_amount,
        coalesce(sold.n, 0) AS line_ct, coalesce(sold.total, 0)::DECIMAL(18, 2) AS line_amount,
        coalesce(paid.n, 0) AS payment_ct, coalesce(paid.total, 0)::DECIMAL(18, 2) AS paid_amount
    FROM placed_orders LEFT JOIN sold ON sold.order_id = id LEFT JOIN paid ON paid.order_id = id
)
SELECT order_id,
    CASE WHEN line_ct = 0 THEN 'no_lines' WHEN line_amount <> total_amount THEN 'line_mismatch' WHEN payment_ct > 1
        THEN 'paid_twice'
         WHEN payment_ct = 1 AND paid_amount <> total_amount THEN 'payment_mismatch' END AS problem,
    total_amount, line_ct, line_amount, payment_ct, paid_amount
FROM balances WHERE problem IS NOT NULL
