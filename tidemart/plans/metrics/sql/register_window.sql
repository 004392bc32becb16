WITH registrations AS (
    SELECT time_bucket(INTERVAL 10 SECOND, TRY_CAST(data['create_time'] AS TIMESTAMP)) AS window_time
    FROM changes
    WHERE tbl = 'user_info' AND kind = 'insert' AND data['id'] IS NOT NULL
        AND strftime(TRY_CAST(data['create_time'] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = data['create_time']
)
SELECT window_time::VARCHAR AS stt, (window_time + INTERVAL 10 SECOND)::VARCHAR AS edt,
    strftime(window_time, '%Y%m%d') AS cur_date, count(*) AS register_ct
FROM registrations GROUP BY ALL
