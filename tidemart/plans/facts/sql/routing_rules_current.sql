WITH last_events AS (
    SELECT * FROM (SELECT * REPLACE (NULL AS source_type) FROM dimension_events
        UNION ALL SELECT * REPLACE (NULL AS sink_row_key) FROM fact_events)
    QUALIFY row_number() OVER (PARTITION BY config_table, source_table, source_type ORDER BY arrived DESC, seq DESC) = 1
)
SELECT config_table, source_table, source_type, sink_table, sink_columns, sink_row_key,
    (SELECT count(*) FROM changes WHERE tbl = source_table AND (source_type IS NULL OR kind = source_type)) AS change_ct
FROM last_events WHERE op <> 'd'
