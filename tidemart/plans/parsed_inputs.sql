-- The input tables, parsed. A `body` is null unless the payload is one JSON object.
WITH RECURSIVE
log_bodies AS MATERIALIZED (
    SELECT *,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS body
    FROM topic_log
),
logs AS MATERIALIZED (
    SELECT seq, arrived, payload, body,
        CASE WHEN json_type(body, '$.ts') LIKE '%BIGINT' THEN TRY_CAST(body ->> '$.ts' AS BIGINT) END AS ts,
        body ->> '$.common.mid' AS mid, body ->> '$.common.uid' AS uid, body ->> '$.common.sid' AS sid,
        body ->> '$.common.vc' AS vc, body ->> '$.common.ch' AS ch, body ->> '$.common.ar' AS ar,
        body ->> '$.common.is_new' AS is_new,
        body ->> '$.page.page_id' AS page_id, body ->> '$.page.last_page_id' AS last_page_id,
        body ->> '$.page.item' AS item, body ->> '$.page.item_type' AS item_type,
        CASE WHEN json_type(body, '$.page.during_time') LIKE '%BIGINT'
            THEN TRY_CAST(body ->> '$.page.during_time' AS BIGINT) END AS during_time,
        coalesce(json_type(body, '$.page') = 'OBJECT', false) AS has_page,
        coalesce(json_type(body, '$.start') = 'OBJECT', false) AS has_start,
        coalesce(json_type(body, '$.err') = 'OBJECT', false) AS has_err,
        json_extract(body, '$.displays[*]') AS displays, json_extract(body, '$.actions[*]') AS actions
    FROM log_bodies
),
valid_logs AS (
    SELECT *, floor(ts / 10000)::BIGINT * 10 AS window_start,
        epoch_ms((window_start + 28800) * 1000) AS window_time, window_time::DATE AS dt,
        window_time::VARCHAR AS stt, (window_time + INTERVAL 10 SECOND)::VARCHAR AS edt,
        strftime(window_time, '%Y%m%d') AS cur_date
    FROM logs WHERE mid IS NOT NULL AND ts IS NOT NULL AND (has_page OR has_start)
),
first_days AS (
    SELECT mid, arg_min(CASE WHEN is_new = '1' THEN dt ELSE dt - 1 END, seq) AS first_dt
    FROM valid_logs WHERE is_new IN ('0', '1') GROUP BY mid
),
repaired_logs AS (
    SELECT * REPLACE (CASE WHEN is_new = '1' AND dt <> first_dt THEN '0' ELSE is_new END AS is_new)
    FROM valid_logs LEFT JOIN first_days USING (mid)
),
page_views AS (SELECT * FROM valid_logs WHERE NOT has_start),
distinct_views AS (SELECT * FROM page_views QUALIFY seq = min(seq) OVER (PARTITION BY payload)),
logins AS (SELECT * FROM page_views WHERE uid IS NOT NULL AND coalesce(last_page_id, 'login') = 'login'),
searches AS (SELECT * FROM page_views WHERE last_page_id = 'search' AND item_type = 'keyword' AND item IS NOT NULL),
phrase_words AS (
    SELECT item, list_transform(regexp_extract_all(item, pattern), lambda word: lower(word)) AS words
    FROM (SELECT DISTINCT item FROM searches), (
        SELECT concat_ws('|', string_agg(word, '|' ORDER BY length(word) DESC), '[A-Za-z0-9]+|[\x{4e00}-\x{9fff}]')
        FROM search_lexicon WHERE regexp_full_match(word, '[\x{4e00}-\x{9fff}]+')
    ) AS lexicon(pattern)
),
search_keywords AS (
    SELECT *, unnest(CASE WHEN len(words) = 0 THEN [NULL] ELSE list_distinct(words) END) AS keyword
    FROM searches JOIN phrase_words USING (item)
),
change_bodies AS MATERIALIZED (
    SELECT *,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS body
    FROM topic_db
),
changes AS MATERIALIZED (
    SELECT seq, arrived, payload, body, body ->> '$.database' AS db, body ->> '$.table' AS tbl,
        body ->> '$.type' AS kind,
        CASE WHEN json_type(body, '$.ts') LIKE '%BIGINT' THEN TRY_CAST(body ->> '$.ts' AS BIGINT) END AS ts,
        epoch_ms((ts + 28800) * 1000)::DATE AS dt,
        CASE WHEN json_type(body, '$.data') = 'OBJECT' THEN (body -> '$.data')::MAP(VARCHAR, VARCHAR) END AS data,
        CASE WHEN json_type(body, '$.old') = 'OBJECT' THEN (body -> '$.old')::MAP(VARCHAR, VARCHAR) END AS former
    FROM change_bodies
),
-- `money` and `whole` hold the fields of `data` that can be read as amounts and as quantities.
shop AS (
    SELECT *, data['id'] AS id,
        map(map_keys(data), list_transform(map_values(data),
            lambda v: TRY_CAST(regexp_extract(v, '^-?\d+(\.\d\d?)?$') AS DECIMAL(18, 2)))) AS money,
        map(map_keys(data), list_transform(map_values(data),
            lambda v: TRY_CAST(regexp_extract(v, '^-?\d+$') AS BIGINT))) AS whole
    FROM changes WHERE db = 'shop'
),
row_changes AS (
    SELECT * FROM shop
    WHERE tbl IS NOT NULL AND ts IS NOT NULL AND id IS NOT NULL
        AND kind IN ('insert', 'update', 'delete', 'bootstrap-insert')
),
inserts AS (SELECT * FROM shop WHERE kind = 'insert'),
last_inserts AS (
    SELECT * FROM inserts WHERE id IS NOT NULL AND ts IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY tbl, id)
),
order_lines AS (
    SELECT *, data['order_id'] AS order_id, data['sku_id'] AS sku_id FROM last_inserts WHERE tbl = 'order_detail'
),
placed_orders AS (SELECT *, data['user_id'] AS user_id FROM last_inserts WHERE tbl = 'order_info'),
payments AS (
    SELECT *, data['order_id'] AS order_id FROM shop
    WHERE tbl = 'payment_info' AND kind = 'update' AND former['payment_status'] IS NOT NULL
        AND data['payment_status'] = '1602'
),
cart_adds AS (
    SELECT *, whole['sku_num'] - TRY_CAST(regexp_extract(former['sku_num'], '^-?\d+$') AS BIGINT) AS raised_by
    FROM shop WHERE tbl = 'cart_info' AND (kind = 'insert' OR (kind = 'update' AND raised_by > 0))
),
feed_bodies AS MATERIALIZED (
    SELECT *,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS body
    FROM order_feed
),
feed AS MATERIALIZED (
    SELECT *, body::MAP(VARCHAR, VARCHAR) AS data, data['id'] AS id,
        map(map_keys(data), list_transform(map_values(data),
            lambda v: TRY_CAST(regexp_extract(v, '^-?\d+(\.\d\d?)?$') AS DECIMAL(18, 2)))) AS money,
        TRY_CAST(regexp_extract(data['sku_num'], '^-?\d+$') AS BIGINT) AS units,
        CASE WHEN json_type(body, '$.ts') LIKE '%BIGINT' THEN TRY_CAST(body ->> '$.ts' AS BIGINT) END AS ts
    FROM feed_bodies
),
line_versions AS (
    SELECT seq, arrived, id, ts, data['sku_id'] AS sku_id, data['order_id'] AS order_id,
        data['province_id'] AS province_id,
        coalesce(money['order_price'] * units, 0) AS original, coalesce(money['split_activity_amount'], 0) AS activity,
        coalesce(money['split_coupon_amount'], 0) AS coupon, coalesce(money['split_total_amount'], 0) AS paid,
        floor(ts / 10)::BIGINT * 10 AS window_start, epoch_ms((window_start + 28800) * 1000) AS window_time,
        window_time::VARCHAR AS stt, (window_time + INTERVAL 10 SECOND)::VARCHAR AS edt,
        strftime(window_time, '%Y%m%d') AS cur_date
    FROM feed WHERE id IS NOT NULL AND ts IS NOT NULL
),
live_lines AS (
    SELECT * FROM feed WHERE msg_key IS NOT NULL AND (payload IS NULL OR body IS NOT NULL)
    QUALIFY seq = max(seq) OVER (PARTITION BY msg_key) AND payload IS NOT NULL
),
store_rows AS (SELECT dim_table, row_key, map(list(cell_name), list(cell_value)) AS cells FROM dim_store GROUP BY ALL),
base_rows AS (SELECT dim_table, row_key, map(list(cell_name), list(cell_value)) AS cells FROM dim_base GROUP BY ALL),
skus AS (
    SELECT sku.row_key AS sku_id, sku.cells['sku_name'] AS sku_name,
        TRY_CAST(regexp_extract(sku.cells['price'], '^-?\d+(\.\d\d?)?$') AS DECIMAL(18, 2)) AS price,
        sku.cells['spu_id'] AS spu_id, spu.cells['spu_name'] AS spu_name,
        sku.cells['tm_id'] AS trademark_id, brand.cells['tm_name'] AS trademark_name,
        sku.cells['category3_id'] AS category3_id, c3.cells['name'] AS category3_name,
        c3.cells['category2_id'] AS category2_id, c2.cells['name'] AS category2_name,
        c2.cells['category1_id'] AS category1_id, c1.cells['name'] AS category1_name
    FROM store_rows sku
    LEFT JOIN store_rows spu ON spu.dim_table = 'dim_spu_info' AND spu.row_key = sku.cells['spu_id']
    LEFT JOIN base_rows brand ON brand.dim_table = 'dim_base_trademark' AND brand.row_key = sku.cells['tm_id']
    LEFT JOIN base_rows c3 ON c3.dim_table = 'dim_base_category3' AND c3.row_key = sku.cells['category3_id']
    LEFT JOIN base_rows c2 ON c2.dim_table = 'dim_base_category2' AND c2.row_key = c3.cells['category2_id']
    LEFT JOIN base_rows c1 ON c1.dim_table = 'dim_base_category1' AND c1.row_key = c2.cells['category1_id']
    WHERE sku.dim_table = 'dim_sku_info'
),
-- Stored rules, as snapshots from before all time, and the changes to them.
rule_events AS (
    SELECT 'table_process_dim' AS config_table, 'r' AS op, '-infinity'::TIMESTAMPTZ AS arrived, 0 AS seq, *
    FROM table_process_dim
    UNION ALL BY NAME
    SELECT 'table_process_dwd' AS config_table, 'r' AS op, '-infinity'::TIMESTAMPTZ AS arrived, 0 AS seq, *
    FROM table_process_dwd
    UNION ALL BY NAME
    SELECT config_table, op, arrived, seq, unnest(CASE WHEN op = 'd' THEN row_before ELSE row_after END)
    FROM config_feed
),
dimension_events AS (SELECT * FROM rule_events WHERE config_table = 'table_process_dim' AND source_table IS NOT NULL),
fact_events AS (
    SELECT * FROM rule_events
    WHERE config_table = 'table_process_dwd' AND source_table IS NOT NULL AND source_type IS NOT NULL
),
-- The dimensions after all changes and rule changes.
synced_cells AS (
    WITH ruled AS (
        SELECT c.seq, c.arrived, c.kind, c.data, r.op, r.sink_table, r.sink_row_key,
            string_split(r.sink_columns, ',') AS kept
        FROM shop c JOIN dimension_events r ON r.source_table = c.tbl AND r.arrived <= c.arrived
        WHERE coalesce(c.kind, '') NOT IN ('bootstrap-start', 'bootstrap-complete')
        QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY r.arrived DESC, r.seq DESC) = 1
    ), applied AS (
        SELECT *, data[sink_row_key] AS row_key FROM ruled
        WHERE op <> 'd' AND sink_table IS NOT NULL AND list_contains(kept, sink_row_key) AND row_key IS NOT NULL
    ), writes AS (
        SELECT sink_table AS dim_table, row_key, cell_name, data[cell_name] AS cell_value, arrived, seq
        FROM (SELECT *, unnest(kept) AS cell_name FROM applied WHERE kind IS DISTINCT FROM 'delete')
        WHERE cell_value IS NOT NULL
        UNION ALL SELECT dim_table, row_key, cell_name, cell_value, '-infinity'::TIMESTAMPTZ, 0 FROM dim_base
        UNION ALL SELECT dim_table, row_key, cell_name, cell_value, '-infinity'::TIMESTAMPTZ, 1 FROM dim_store
    )
    SELECT dim_table, row_key, cell_name, cell_value FROM writes w
    WHERE NOT EXISTS (
        SELECT 1 FROM dimension_events r
        WHERE r.sink_table = w.dim_table AND r.op NOT IN ('r', 'c') AND r.arrived > w.arrived
    ) AND NOT EXISTS (
        SELECT 1 FROM applied d
        WHERE d.kind = 'delete' AND d.sink_table = w.dim_table AND d.row_key = w.row_key
            AND (d.arrived, d.seq) > (w.arrived, w.seq)
    )
    QUALIFY row_number() OVER (PARTITION BY dim_table, row_key, cell_name ORDER BY arrived DESC, seq DESC) = 1
)
