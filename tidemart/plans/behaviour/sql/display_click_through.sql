WITH linked AS (
    SELECT *,
        lead(CASE WHEN page_id = 'good_detail' THEN item END) OVER (PARTITION BY mid, sid ORDER BY ts, seq) AS opened
    FROM distinct_views WHERE sid IS NOT NULL
), impressions AS (
    SELECT page_id, opened, shown ->> '$.item' AS item,
        CASE WHEN json_type(shown, '$.pos') LIKE '%BIGINT' THEN TRY_CAST(shown ->> '$.pos' AS INT) END AS pos
    FROM (SELECT page_id, opened, unnest(displays) AS shown FROM linked)
)
SELECT page_id, pos, count(*) AS display_ct, count(*) FILTER (item = opened) AS click_ct,
    click_ct / display_ct AS click_rate
FROM impressions WHERE item IS NOT NULL GROUP BY page_id, pos
