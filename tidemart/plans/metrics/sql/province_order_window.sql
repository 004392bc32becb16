WITH deltas AS (
    SELECT *, paid - lag(paid, 1, 0) OVER (PARTITION BY id ORDER BY seq) AS delta
    FROM line_versions WHERE order_id IS NOT NULL AND province_id IS NOT NULL
)
SELECT stt, edt, cur_date, province_id, cells['name'] AS province_name, count(DISTINCT order_id) AS order_count,
    sum(delta)::DECIMAL(18, 2) AS order_amount
FROM deltas LEFT JOIN base_rows ON dim_table = 'dim_base_province' AND row_key = province_id GROUP BY ALL
