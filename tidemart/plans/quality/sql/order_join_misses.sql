WITH partners AS (
    SELECT tbl, ts, CASE WHEN tbl = 'order_info' THEN id ELSE data['order_detail_id'] END AS link FROM inserts
    WHERE ts IS NOT NULL
)
SELECT l.id, partner_table, l.order_id, min(abs(p.ts - l.ts)) AS gap_seconds
FROM (SELECT *, unnest(['order_info', 'order_detail_activity', 'order_detail_coupon']) AS partner_table
    FROM order_lines) l
LEFT JOIN partners p ON p.tbl = partner_table AND p.link = CASE WHEN partner_table = 'order_info'
    THEN l.order_id ELSE l.id END
GROUP BY l.id, partner_table, l.order_id
HAVING gap_seconds > 5 OR (gap_seconds IS NULL AND partner_table = 'order_info')
