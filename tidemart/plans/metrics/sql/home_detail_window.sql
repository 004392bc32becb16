SELECT stt, edt, cur_date, count(*) FILTER (page_id = 'home') AS home_uv_ct,
    count(*) FILTER (page_id = 'good_detail') AS good_detail_uv_ct
FROM (FROM page_views WHERE page_id IN ('home', 'good_detail')
    QUALIFY seq = min(seq) OVER (PARTITION BY mid, page_id, dt))
GROUP BY ALL
