WITH buyers AS (
    SELECT trademark_id, trademark_name, o.user_id, count(DISTINCT o.id) AS purchases
    FROM order_lines l JOIN skus USING (sku_id) JOIN placed_orders o ON o.id = l.order_id
    WHERE trademark_id IS NOT NULL AND o.user_id IS NOT NULL GROUP BY ALL
)
SELECT trademark_id, trademark_name, count(*) AS buyer_ct, count(*) FILTER (purchases > 1) AS repeat_buyer_ct,
    repeat_buyer_ct / buyer_ct AS repeat_rate
FROM buyers GROUP BY trademark_id, trademark_name
