WITH shelves AS (
    SELECT data['sku_id'] AS sku_id, greatest(whole['sku_num'], 0) AS units FROM row_changes WHERE tbl = 'ware_stock'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1 AND kind <> 'delete'
), sales AS (
    SELECT sku_id, sum(greatest(whole['sku_num'], 0))::BIGINT AS sold
    FROM order_lines WHERE (SELECT epoch_ms(max(arrived)) // 1000 FROM topic_db) - ts BETWEEN 0 AND 7 * 86400 - 1
    GROUP BY sku_id
)
SELECT sku_id, sum(units)::BIGINT AS stock_units, coalesce(sold, 0) AS sold_units,
    sum(units) / nullif(sold, 0) * 7 AS cover_days
FROM shelves LEFT JOIN sales USING (sku_id) WHERE sku_id IS NOT NULL GROUP BY sku_id, sold
