WITH firsts AS (
    SELECT time_bucket(INTERVAL 10 SECOND, epoch_ms((ts + 28800) * 1000)) AS window_time
    FROM cart_adds WHERE ts IS NOT NULL AND data['user_id'] IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY data['user_id'], dt)
)
SELECT window_time::VARCHAR AS stt, (window_time + INTERVAL 10 SECOND)::VARCHAR AS edt,
    strftime(window_time, '%Y%m%d') AS cur_date, count(*) AS cart_add_uu_ct
FROM firsts GROUP BY ALL
