SELECT stt, edt, cur_date, count(*) FILTER (late IS NOT TRUE) AS pv_ct, count(*) FILTER (late) AS late_ct
FROM (
    SELECT *, max(ts)
        OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= (window_start + 13) * 1000 AS late
    FROM page_views
) GROUP BY ALL
