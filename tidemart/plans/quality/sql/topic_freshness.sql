WITH messages AS (
    SELECT *, timezone('UTC', arrived) + INTERVAL 8 HOUR AS shop_time, epoch_us(arrived) // 1000000 - ts AS behind
    FROM (
        SELECT 'topic_log' AS topic, arrived, floor(ts / 1000)::BIGINT AS ts FROM logs
        UNION ALL SELECT 'topic_db', arrived, ts FROM changes
        UNION ALL SELECT 'order_feed', arrived, ts FROM feed
    )
)
SELECT topic, shop_time::DATE AS dt, hour(shop_time)::INT AS hour_no, count(*) AS message_ct,
    count(*) - count(ts) AS untimed_ct, count(*) FILTER (behind < 0) AS ahead_ct,
    count(*) FILTER (behind > 60) AS over_minute_ct, count(*) FILTER (behind > 3600) AS over_hour_ct,
    max(behind) AS max_lag_seconds
FROM messages GROUP BY ALL
