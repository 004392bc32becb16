SELECT v.id, p.order_id, p.data['user_id'] AS user_id, p.data['payment_type'] AS payment_type_code,
    info.dic_name AS payment_type_name, p.data['callback_time'] AS payment_time, v.data['sku_id'] AS sku_id,
    v.data['province_id'] AS province_id, v.data['activity_id'] AS activity_id,
    v.data['activity_rule_id'] AS activity_rule_id, v.data['coupon_id'] AS coupon_id, v.data['sku_name'] AS sku_name,
    v.data['order_price'] AS order_price, v.data['sku_num'] AS sku_num,
    v.data['split_total_amount'] AS split_total_amount,
    v.data['split_activity_amount'] AS split_activity_amount, v.data['split_coupon_amount'] AS split_coupon_amount, p.ts
FROM feed v
JOIN payments p ON p.order_id = v.data['order_id'] AND p.ts BETWEEN v.ts - 900 AND v.ts + 5
LEFT JOIN dim_base_dic ON rowkey = p.data['payment_type']
WHERE v.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY p.seq DESC, v.seq DESC) = 1
