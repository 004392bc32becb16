SELECT o.id AS order_id, o.user_id, o.money['total_amount'] AS total_amount, o.ts + 900 AS deadline_ts,
    (SELECT min(p.ts) FROM payments p WHERE p.order_id = o.id) AS late_paid_ts
FROM placed_orders o
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.id AND p.ts <= o.ts + 900)
