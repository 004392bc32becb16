WITH ruled AS (
    SELECT c.seq, c.data, r.op, r.sink_table, string_split(r.sink_columns, ',') AS kept
    FROM changes c JOIN fact_events r ON r.source_table = c.tbl AND r.source_type = c.kind AND r.arrived <= c.arrived
    QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY r.arrived DESC, r.seq DESC) = 1
)
SELECT seq, sink_table, field_name, data[field_name] AS field_value
FROM (SELECT *, unnest(list_distinct(kept)) AS field_name FROM ruled WHERE op <> 'd' AND sink_table IS NOT NULL)
WHERE field_value IS NOT NULL
