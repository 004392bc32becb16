WITH states AS (
    SELECT row_key AS sku_id, NULL::BIGINT AS ts, [cells['price'], cells['sku_name'], cells['category3_id']] AS state
    FROM store_rows WHERE dim_table = 'dim_sku_info'
    UNION ALL
    SELECT id, ts, CASE WHEN kind <> 'delete' THEN [data['price'], data['sku_name'], data['category3_id']] END
    FROM row_changes WHERE tbl = 'sku_info' QUALIFY seq = max(seq) OVER (PARTITION BY id, ts)
), turns AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sku_id ORDER BY ts NULLS FIRST)
)
SELECT sku_id, (count(state) OVER in_time)::INT AS version_no, ts AS valid_from, lead(ts) OVER in_time AS valid_to,
    state[1] AS price, state[2] AS sku_name, state[3] AS category3_id
FROM turns WINDOW in_time AS (PARTITION BY sku_id ORDER BY ts NULLS FIRST) QUALIFY state IS NOT NULL
