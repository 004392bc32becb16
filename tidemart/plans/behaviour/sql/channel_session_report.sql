WITH visits AS (
    SELECT mid, first(dt ORDER BY ts, seq) AS dt, first(ch ORDER BY ts, seq) AS ch, count(*) AS page_ct,
        coalesce(sum(during_time), 0) AS duration
    FROM distinct_views WHERE sid IS NOT NULL GROUP BY mid, sid
)
SELECT dt, ch, count(*) AS session_ct, count(DISTINCT mid) AS visitor_ct, avg(page_ct) AS avg_pages,
    avg(duration) AS avg_duration_ms, avg((page_ct = 1)::INT) AS bounce_rate
FROM visits GROUP BY ALL
