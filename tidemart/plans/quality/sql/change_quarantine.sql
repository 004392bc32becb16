SELECT CASE WHEN body IS NULL THEN 'malformed'
        WHEN db IS DISTINCT FROM 'shop' THEN 'other_database'
        WHEN kind IN ('bootstrap-start', 'bootstrap-complete') THEN 'marker'
        WHEN coalesce(cardinality(data), 0) = 0 THEN 'no_data'
        WHEN rules.source_table IS NULL THEN 'no_rule'
        WHEN data[sink_row_key] IS NULL THEN 'no_row_key'
        ELSE 'accepted' END AS verdict,
    tbl AS source_table, count(*) AS message_ct, min(seq) AS first_seq, max(seq) AS last_seq
FROM changes LEFT JOIN table_process_dim rules ON rules.source_table = tbl GROUP BY ALL
