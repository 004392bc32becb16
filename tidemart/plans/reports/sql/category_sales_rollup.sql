SELECT dt, (3 - bit_count(grouping(category1_id, category2_id, category3_id)))::INT AS depth,
    category1_id, category2_id, category3_id, count(DISTINCT order_id) AS order_ct,
    coalesce(sum(whole['sku_num']), 0)::BIGINT AS sku_num,
    coalesce(sum(money['split_total_amount']), 0)::DECIMAL(18, 2) AS order_amount
FROM order_lines LEFT JOIN skus USING (sku_id) GROUP BY dt, ROLLUP (category1_id, category2_id, category3_id)
