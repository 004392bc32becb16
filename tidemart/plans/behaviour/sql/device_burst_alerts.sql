SELECT mid, dt, min(ts) AS first_ts, count(*) AS fast_ct, max(rate) AS peak_rate
FROM (SELECT *, count(*) OVER (PARTITION BY mid ORDER BY ts RANGE 59999 PRECEDING) AS rate FROM page_views)
WHERE rate > 30 GROUP BY ALL
