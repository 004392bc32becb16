WITH deltas AS (
    SELECT stt, edt, cur_date, sku_id,
        original - lag(original, 1, 0) OVER line AS original, activity - lag(activity, 1, 0) OVER line AS activity,
        coupon - lag(coupon, 1, 0) OVER line AS coupon, paid - lag(paid, 1, 0) OVER line AS paid
    FROM line_versions WHERE sku_id IS NOT NULL WINDOW line AS (PARTITION BY id ORDER BY seq)
)
SELECT stt, edt, cur_date, trademark_id, trademark_name, category1_id, category1_name, category2_id, category2_name,
    category3_id, category3_name, sku_id, sku_name, spu_id, spu_name,
    sum(original)::DECIMAL(18, 2) AS original_amount, sum(activity)::DECIMAL(18, 2) AS activity_reduce_amount,
    sum(coupon)::DECIMAL(18, 2) AS coupon_reduce_amount, sum(paid)::DECIMAL(18, 2) AS order_amount
FROM deltas LEFT JOIN skus USING (sku_id) GROUP BY ALL
