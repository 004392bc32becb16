WITH deeds AS (
    SELECT 'order' AS deed, seq, ts, dt, data['user_id'] AS user_id FROM inserts WHERE tbl = 'order_info'
    UNION ALL SELECT 'payment', seq, ts, dt, data['user_id'] FROM payments
), firsts AS (
    SELECT deed, time_bucket(INTERVAL 10 SECOND, epoch_ms((ts + 28800) * 1000)) AS window_time,
        seq = min(seq) OVER (PARTITION BY deed, user_id) AS first_ever
    FROM deeds WHERE ts IS NOT NULL AND user_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY deed, user_id, dt)
)
SELECT window_time::VARCHAR AS stt, (window_time + INTERVAL 10 SECOND)::VARCHAR AS edt,
    strftime(window_time, '%Y%m%d') AS cur_date,
    count(*) FILTER (deed = 'order') AS order_uu_ct, count(*) FILTER (deed = 'payment') AS payment_uu_ct,
    count(*) FILTER (deed = 'order' AND first_ever) AS order_new_ct,
    count(*) FILTER (deed = 'payment' AND first_ever) AS payment_new_ct
FROM firsts GROUP BY ALL
