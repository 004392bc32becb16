SELECT l.id, l.sku_id, l.ts, l.money['order_price'] AS order_price,
    CASE WHEN c.seq IS NULL THEN skus.price WHEN c.kind <> 'delete' THEN c.money['price'] END AS list_price,
    (order_price - list_price)::DECIMAL(18, 2) AS price_gap
FROM order_lines l
LEFT JOIN skus USING (sku_id)
LEFT JOIN row_changes c ON c.tbl = 'sku_info' AND c.id = l.sku_id AND c.ts <= l.ts
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY c.ts DESC, c.seq DESC) = 1
