WITH hours AS (
    SELECT data['province_id'] AS province_id, shop_time::DATE AS dt, hour(shop_time)::INT AS hour_no,
        count(*) AS line_ct,
        coalesce(sum(money['split_total_amount']), 0)::DECIMAL(18, 2) AS hour_amount
    FROM (SELECT *, epoch_ms((ts + 28800) * 1000) AS shop_time FROM live_lines)
    WHERE ts IS NOT NULL AND data['province_id'] IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(hour_amount) OVER (PARTITION BY province_id, dt ORDER BY hour_no))::DECIMAL(18, 2) AS day_amount
FROM hours
