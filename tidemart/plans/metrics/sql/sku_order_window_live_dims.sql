WITH sums AS (
    SELECT stt, edt, cur_date, sku_id, to_timestamp(window_start + 10) AS ended,
        sum(delta)::DECIMAL(18, 2) AS order_amount
    FROM (SELECT *, paid - lag(paid, 1, 0) OVER (PARTITION BY id ORDER BY seq) AS delta FROM line_versions
        WHERE sku_id IS NOT NULL)
    GROUP BY ALL
), writes AS (
    SELECT 'dim_' || tbl AS dim_table, id, cell, CASE WHEN kind IS DISTINCT FROM 'delete' THEN data[cell] END AS text,
        arrived, seq
    FROM (SELECT *, unnest(['sku_name', 'tm_id', 'tm_name']) AS cell FROM shop
        WHERE tbl IN ('sku_info', 'base_trademark'))
    WHERE kind = 'delete' OR data[cell] IS NOT NULL
    UNION ALL
    SELECT dim_table, row_key, cell_name, cell_value, '-infinity'::TIMESTAMPTZ, NULL
    FROM (FROM dim_store WHERE dim_table = 'dim_sku_info' UNION ALL FROM dim_base
        WHERE dim_table = 'dim_base_trademark')
), named AS (
    SELECT *,
        (SELECT last(text ORDER BY seq NULLS FIRST) FROM writes
         WHERE dim_table = 'dim_sku_info' AND id = sku_id AND cell = 'sku_name' AND arrived < ended) AS sku_name,
        (SELECT last(text ORDER BY seq NULLS FIRST) FROM writes
         WHERE dim_table = 'dim_sku_info' AND id = sku_id AND cell = 'tm_id' AND arrived < ended) AS trademark_id
    FROM sums
)
SELECT stt, edt, cur_date, sku_id, sku_name, trademark_id,
    (SELECT last(text ORDER BY seq NULLS FIRST) FROM writes
     WHERE dim_table = 'dim_base_trademark' AND id = trademark_id AND cell = 'tm_name'
         AND arrived < ended) AS trademark_name,
    order_amount
FROM named
