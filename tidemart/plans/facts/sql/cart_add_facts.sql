SELECT seq, id, data['user_id'] AS user_id, data['sku_id'] AS sku_id, data['cart_price'] AS cart_price,
    CASE WHEN kind = 'insert' THEN data['sku_num'] ELSE raised_by::VARCHAR END AS sku_num,
    data['sku_name'] AS sku_name, data['is_checked'] AS is_checked, data['create_time'] AS create_time,
    data['operate_time'] AS operate_time, data['is_ordered'] AS is_ordered, data['order_time'] AS order_time,
    data['source_type'] AS source_type, data['source_id'] AS source_id, ts
FROM cart_adds
