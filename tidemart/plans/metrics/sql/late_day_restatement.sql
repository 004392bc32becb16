WITH loaded AS (SELECT (timezone('UTC', arrived) + INTERVAL 8 HOUR)::DATE AS load_dt, dt, mid FROM page_views)
SELECT loads.load_dt, dt, count(*) FILTER (loaded.load_dt = loads.load_dt) AS added_pv_ct, count(*) AS pv_ct,
    count(DISTINCT mid) AS uv_ct
FROM (SELECT DISTINCT load_dt, dt FROM loaded) loads JOIN loaded USING (dt)
WHERE loaded.load_dt <= loads.load_dt GROUP BY ALL
