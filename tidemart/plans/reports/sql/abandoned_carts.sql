WITH entries AS (
    SELECT *, max(ts) OVER () AS newest_ts FROM row_changes WHERE tbl = 'cart_info' AND kind <> 'bootstrap-insert'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
)
SELECT data['user_id'] AS user_id, count(*) AS entry_ct, coalesce(sum(whole['sku_num']), 0)::BIGINT AS sku_num,
    coalesce(sum(money['cart_price'] * whole['sku_num']), 0)::DECIMAL(18, 2) AS cart_amount, max(ts) AS last_ts
FROM entries
WHERE kind <> 'delete' AND user_id IS NOT NULL AND data['is_ordered'] IS DISTINCT FROM '1' AND newest_ts - ts > 86400
GROUP BY ALL
