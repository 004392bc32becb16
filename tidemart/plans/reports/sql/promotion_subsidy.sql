WITH grants AS (
    SELECT replace(tbl, 'order_detail_', '') AS promo_kind, data[promo_kind || '_id'] AS promo_id,
        data['order_detail_id'] AS line_id
    FROM inserts WHERE tbl IN ('order_detail_activity', 'order_detail_coupon')
    QUALIFY seq = max(seq) OVER (PARTITION BY tbl, line_id)
)
SELECT promo_kind, promo_id, count(DISTINCT order_id) AS order_ct,
    coalesce(sum(money['order_price'] * whole['sku_num']), 0)::DECIMAL(18, 2) AS original_amount,
    coalesce(sum(money['split_' || promo_kind || '_amount']), 0)::DECIMAL(18, 2) AS reduce_amount,
    reduce_amount::DOUBLE / nullif(original_amount, 0)::DOUBLE AS subsidy_rate
FROM grants JOIN order_lines ON id = line_id WHERE promo_id IS NOT NULL GROUP BY promo_kind, promo_id
