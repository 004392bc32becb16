WITH ruled AS (
    SELECT c.data, r.op, r.sink_table, string_split(r.sink_columns, ',') AS kept,
        TRY_CAST(c.data['create_time'] AS TIMESTAMP) AS created
    FROM changes c JOIN fact_events r ON r.source_table = c.tbl AND r.source_type = c.kind AND r.arrived <= c.arrived
    QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY r.arrived DESC, r.seq DESC) = 1
), deeds AS (
    SELECT dt, 'cart' AS deed FROM (SELECT DISTINCT dt, data['user_id'] AS user_id FROM cart_adds WHERE ts IS NOT NULL)
    WHERE user_id IS NOT NULL
    UNION ALL SELECT created::DATE, 'registration' FROM ruled
    WHERE op <> 'd' AND sink_table = 'dwd_user_register' AND list_has_all(kept, ['id', 'create_time'])
        AND data['id'] IS NOT NULL AND strftime(created, '%Y-%m-%d %H:%M:%S') = data['create_time']
    UNION ALL SELECT dt, 'keyword' FROM search_keywords WHERE keyword IS NOT NULL
)
SELECT dt, count(*) FILTER (deed = 'cart') AS cart_user_ct, count(*) FILTER (deed = 'registration') AS register_ct,
    count(*) FILTER (deed = 'keyword') AS keyword_ct
FROM deeds GROUP BY dt
