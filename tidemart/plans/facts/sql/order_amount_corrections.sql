SELECT seq, id, sku_id, ts,
    coalesce(epoch_us(arrived) - epoch_us(lag(arrived) OVER line) < 30000000, false) AS corrected,
    (original - if(corrected, lag(original) OVER line, 0))::DECIMAL(18, 2) AS original_delta,
    (activity - if(corrected, lag(activity) OVER line, 0))::DECIMAL(18, 2) AS activity_delta,
    (coupon - if(corrected, lag(coupon) OVER line, 0))::DECIMAL(18, 2) AS coupon_delta,
    (paid - if(corrected, lag(paid) OVER line, 0))::DECIMAL(18, 2) AS order_delta
FROM line_versions WHERE sku_id IS NOT NULL WINDOW line AS (PARTITION BY id ORDER BY seq)
