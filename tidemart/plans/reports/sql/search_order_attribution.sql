SELECT o.id AS order_id, o.user_id, o.money['total_amount'] AS total_amount, s.item AS phrase, s.ch, s.ts AS search_ts
FROM placed_orders o LEFT JOIN searches s ON s.uid = o.user_id AND floor(s.ts / 1000) BETWEEN o.ts - 86400 AND o.ts
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY s.ts DESC, s.seq DESC) = 1
