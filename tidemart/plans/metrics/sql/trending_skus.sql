WITH counts AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, window_time) - to_minutes(shift) AS hour_start, item AS sku_id,
        count(*) AS view_ct
    FROM (SELECT *, unnest(range(0, 60, 10)) AS shift FROM page_views
        WHERE page_id = 'good_detail' AND item IS NOT NULL)
    GROUP BY ALL
)
SELECT hour_start::VARCHAR AS stt, (hour_start + INTERVAL 1 HOUR)::VARCHAR AS edt,
    (row_number() OVER (PARTITION BY hour_start ORDER BY view_ct DESC, sku_id))::INT AS rank_no, sku_id, view_ct
FROM counts QUALIFY rank_no <= 5
