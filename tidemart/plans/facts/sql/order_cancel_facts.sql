SELECT l.id, l.order_id, c.data['user_id'] AS user_id, c.data['province_id'] AS province_id, l.sku_id,
    l.whole['sku_num'] AS sku_num, l.money['split_total_amount'] AS split_total_amount,
    c.former['order_status'] AS previous_status, c.ts AS cancel_ts
FROM order_lines l JOIN row_changes c ON c.id = l.order_id
WHERE c.tbl = 'order_info' AND c.kind = 'update' AND c.data['order_status'] = '1003'
    AND c.former['order_status'] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY c.ts, c.seq) = 1
