WITH sales AS (
    SELECT dt, category1_id, sku_id, coalesce(sum(money['split_total_amount']), 0)::DECIMAL(18, 2) AS order_amount
    FROM order_lines LEFT JOIN skus USING (sku_id) WHERE sku_id IS NOT NULL GROUP BY ALL
)
SELECT dt, category1_id, (row_number() OVER (category ORDER BY order_amount DESC, sku_id))::INT AS rank_no, sku_id,
    order_amount, order_amount::DOUBLE / nullif(sum(order_amount) OVER category, 0)::DOUBLE AS amount_share
FROM sales WINDOW category AS (PARTITION BY dt, category1_id) QUALIFY rank_no <= 3
