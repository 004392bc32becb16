WITH buyers AS (
    SELECT row_key AS user_id, cells['gender'] AS gender, TRY_CAST(cells['birthday'] AS DATE) AS born,
        born::VARCHAR = cells['birthday'] AS is_real
    FROM store_rows WHERE dim_table = 'dim_user_info'
)
SELECT dt, gender,
    CASE WHEN is_real AND born <= dt THEN year(age(dt, born))::INT // 10 * 10 END AS age_from,
    count(*) AS order_ct, count(DISTINCT user_id) AS buyer_ct,
    coalesce(sum(money['total_amount']), 0)::DECIMAL(18, 2) AS order_amount
FROM placed_orders LEFT JOIN buyers USING (user_id) GROUP BY ALL
