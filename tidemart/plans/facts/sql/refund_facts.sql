SELECT r.id, r.data['order_id'] AS order_id, r.data['user_id'] AS user_id, r.data['sku_id'] AS sku_id,
    o.data['province_id'] AS province_id, kinds.info.dic_name AS refund_type_name, reasons.info.dic_name AS reason_name,
    r.money['refund_amount'] AS refund_amount, r.ts AS request_ts,
    (SELECT min(p.ts) FROM row_changes p
     WHERE p.tbl = 'refund_payment' AND p.kind = 'update' AND p.data['refund_id'] = r.id
        AND p.data['refund_status'] = '1602' AND p.former['refund_status'] IS NOT NULL) AS refunded_ts
FROM last_inserts r
LEFT JOIN placed_orders o ON o.id = r.data['order_id']
LEFT JOIN dim_base_dic kinds ON kinds.rowkey = r.data['refund_type']
LEFT JOIN dim_base_dic reasons ON reasons.rowkey = r.data['refund_reason_type']
WHERE r.tbl = 'order_refund_info'
