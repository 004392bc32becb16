WITH records AS (
    SELECT 'topic_log' AS topic, seq, ts FROM logs
    UNION ALL SELECT 'topic_db', seq, ts * 1000 FROM changes
    UNION ALL SELECT 'order_feed', seq, ts * 1000 FROM feed
), timed AS (
    SELECT topic, floor(ts / 10000)::BIGINT * 10000 + 10000 AS window_end,
        max(ts) OVER (PARTITION BY topic ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM records WHERE ts IS NOT NULL
)
SELECT topic, delay_seconds, count(*) AS record_ct,
    count(*) FILTER (stream_time >= window_end + delay_seconds * 1000) AS late_ct
FROM (SELECT *, unnest([0, 3, 5, 60, 900, 3600, 86400]) AS delay_seconds FROM timed) GROUP BY ALL
