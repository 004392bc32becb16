WITH steps AS (
    SELECT *, CASE WHEN kind = 'update' AND former['order_status'] IS NOT NULL THEN data['order_status'] END AS reached
    FROM row_changes WHERE tbl = 'order_info' AND kind IN ('insert', 'update')
)
SELECT id AS order_id, data['user_id'] AS user_id, data['order_status'] AS order_status,
    money['total_amount'] AS total_amount,
    min(ts) FILTER (kind = 'insert') OVER per_order AS created_ts,
    min(ts) FILTER (reached = '1002') OVER per_order AS paid_ts,
    min(ts) FILTER (reached = '1003') OVER per_order AS cancelled_ts,
    min(ts) FILTER (reached = '1004') OVER per_order AS shipped_ts,
    min(ts) FILTER (reached = '1005') OVER per_order AS received_ts
FROM steps WINDOW per_order AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, kind DESC, seq DESC) = 1
