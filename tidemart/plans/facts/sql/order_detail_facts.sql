SELECT d.id, o.id AS order_id, d.data['sku_id'] AS sku_id, o.data['user_id'] AS user_id,
    o.data['province_id'] AS province_id, a.data['activity_id'] AS activity_id,
    a.data['activity_rule_id'] AS activity_rule_id, c.data['coupon_id'] AS coupon_id, d.data['sku_name'] AS sku_name,
    d.data['order_price'] AS order_price, d.data['sku_num'] AS sku_num, d.data['create_time'] AS create_time,
    d.data['split_total_amount'] AS split_total_amount, d.data['split_activity_amount'] AS split_activity_amount,
    d.data['split_coupon_amount'] AS split_coupon_amount, d.ts
FROM inserts d
JOIN inserts o ON o.tbl = 'order_info' AND o.id = d.data['order_id'] AND abs(o.ts - d.ts) <= 5
LEFT JOIN inserts a ON a.tbl = 'order_detail_activity' AND a.data['order_detail_id'] = d.id AND abs(a.ts - d.ts) <= 5
LEFT JOIN inserts c ON c.tbl = 'order_detail_coupon' AND c.data['order_detail_id'] = d.id AND abs(c.ts - d.ts) <= 5
WHERE d.tbl = 'order_detail' AND d.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY d.seq DESC, o.seq DESC, a.seq DESC, c.seq DESC) = 1
