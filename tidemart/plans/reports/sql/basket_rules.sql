WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS support
    FROM (SELECT DISTINCT order_id, sku_id FROM order_lines WHERE order_id IS NOT NULL AND sku_id IS NOT NULL)
)
SELECT one.sku_id, other.sku_id AS with_sku_id, count(*) AS pair_ct, pair_ct / one.support AS confidence,
    confidence * (SELECT count(DISTINCT order_id) FROM contents) / other.support AS lift
FROM contents one JOIN contents other ON one.order_id = other.order_id AND one.sku_id <> other.sku_id
GROUP BY one.sku_id, other.sku_id, one.support, other.support HAVING pair_ct > 1
