-- For input that comes as one batch, in which each line is published once.
WITH matched AS (
    SELECT *, data['sku_id'] AS sku_id, time_bucket(INTERVAL 10 SECOND, epoch_ms((ts + 28800) * 1000)) AS window_time
    FROM inserts d
    WHERE tbl = 'order_detail' AND id IS NOT NULL AND EXISTS (
        SELECT 1 FROM inserts o WHERE o.tbl = 'order_info' AND o.id = d.data['order_id'] AND abs(o.ts - d.ts) <= 5
    )
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
), synced AS (
    SELECT dim_table, row_key, map(list(cell_name), list(cell_value)) AS cells FROM synced_cells GROUP BY ALL
)
SELECT window_time::VARCHAR AS stt, (window_time + INTERVAL 10 SECOND)::VARCHAR AS edt,
    strftime(window_time, '%Y%m%d') AS cur_date,
    sku.cells['tm_id'] AS trademark_id, brand.cells['tm_name'] AS trademark_name,
    c2.cells['category1_id'] AS category1_id, c1.cells['name'] AS category1_name,
    c3.cells['category2_id'] AS category2_id, c2.cells['name'] AS category2_name,
    sku.cells['category3_id'] AS category3_id, c3.cells['name'] AS category3_name,
    sku_id, sku.cells['sku_name'] AS sku_name, sku.cells['spu_id'] AS spu_id, spu.cells['spu_name'] AS spu_name,
    coalesce(sum(money['order_price'] * whole['sku_num']), 0)::DECIMAL(18, 2) AS original_amount,
    coalesce(sum(money['split_activity_amount']), 0)::DECIMAL(18, 2) AS activity_reduce_amount,
    coalesce(sum(money['split_coupon_amount']), 0)::DECIMAL(18, 2) AS coupon_reduce_amount,
    coalesce(sum(money['split_total_amount']), 0)::DECIMAL(18, 2) AS order_amount
FROM matched
LEFT JOIN synced sku ON sku.dim_table = 'dim_sku_info' AND sku.row_key = sku_id
LEFT JOIN synced spu ON spu.dim_table = 'dim_spu_info' AND spu.row_key = sku.cells['spu_id']
LEFT JOIN synced brand ON brand.dim_table = 'dim_base_trademark' AND brand.row_key = sku.cells['tm_id']
LEFT JOIN synced c3 ON c3.dim_table = 'dim_base_category3' AND c3.row_key = sku.cells['category3_id']
LEFT JOIN synced c2 ON c2.dim_table = 'dim_base_category2' AND c2.row_key = c3.cells['category2_id']
LEFT JOIN synced c1 ON c1.dim_table = 'dim_base_category1' AND c1.row_key = c2.cells['category1_id']
WHERE sku_id IS NOT NULL GROUP BY ALL
