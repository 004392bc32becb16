WITH cells AS (
    FROM dim_store UNION ALL FROM dim_base ANTI JOIN dim_store USING (dim_table, row_key, cell_name)
), links AS (
    SELECT dim_table AS used_by, row_key AS user_key, cell_value AS target_key,
        CASE WHEN cell_name IN ('sku_id', 'spu_id', 'activity_id') THEN 'dim_' || replace(cell_name, '_id', '_info')
             WHEN cell_name = 'tm_id' THEN 'dim_base_trademark'
             WHEN cell_name IN ('category3_id', 'category2_id', 'category1_id', 'province_id', 'region_id')
                 THEN 'dim_base_' || replace(cell_name, '_id', '') END AS target
    FROM (
        FROM cells
        UNION ALL
        SELECT 'order_feed', id, unnest(['sku_id', 'province_id', 'activity_id']),
            unnest([data['sku_id'], data['province_id'], data['activity_id']])
        FROM feed WHERE id IS NOT NULL
    )
)
SELECT target AS dim_table, target_key AS row_key, used_by, count(DISTINCT user_key) AS row_ct
FROM links ANTI JOIN cells ON cells.dim_table = target AND cells.row_key = target_key
WHERE target IS NOT NULL AND target_key IS NOT NULL GROUP BY ALL
