WITH signals AS (
    SELECT data['sku_id'] AS sku_id, tbl, data['appraise'] AS appraise
    FROM inserts WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY tbl, id)
    UNION ALL SELECT item, 'page view', NULL FROM page_views WHERE page_id = 'good_detail'
)
SELECT sku_id, count(*) FILTER (tbl = 'page view') AS view_ct, count(*) FILTER (tbl = 'favor_info') AS favor_ct,
    count(*) FILTER (tbl = 'cart_info') AS cart_ct, count(*) FILTER (tbl = 'order_detail') AS line_ct,
    count(*) FILTER (tbl = 'order_refund_info') AS refund_ct,
    count(*) FILTER (tbl = 'comment_info' AND appraise IN ('1201', '1202', '1203')) AS rated_ct,
    count(*) FILTER (tbl = 'comment_info' AND appraise = '1201') / nullif(rated_ct, 0) AS good_rate
FROM signals WHERE sku_id IS NOT NULL GROUP BY sku_id
HAVING view_ct + favor_ct + cart_ct + line_ct + refund_ct + rated_ct > 0
