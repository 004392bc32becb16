SELECT msg_key, seq, data['order_id'] AS order_id, data['sku_id'] AS sku_id, data['user_id'] AS user_id,
    data['province_id'] AS province_id, data['activity_id'] AS activity_id, data['coupon_id'] AS coupon_id,
    units AS sku_num, money['split_total_amount'] AS split_total_amount, ts
FROM live_lines
