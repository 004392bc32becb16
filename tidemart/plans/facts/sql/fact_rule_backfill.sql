WITH ruled AS (
    SELECT c.seq, c.data, era, r.op, r.sink_table, string_split(r.sink_columns, ',') AS kept
    FROM changes c JOIN fact_events r ON r.source_table = c.tbl AND r.source_type = c.kind
    JOIN (VALUES ('past'), ('due')) AS eras(era) ON era = 'due' OR r.arrived <= c.arrived
    QUALIFY row_number() OVER (PARTITION BY c.seq, era ORDER BY r.arrived DESC, r.seq DESC) = 1
), sent AS (
    SELECT seq, sink_table,
        string_agg(field_name, ',' ORDER BY field_name) FILTER (era = 'past') AS past_fields,
        string_agg(field_name, ',' ORDER BY field_name) FILTER (era = 'due') AS due_fields
    FROM (SELECT *, unnest(list_distinct(kept)) AS field_name FROM ruled WHERE op <> 'd' AND sink_table IS NOT NULL)
    WHERE data[field_name] IS NOT NULL GROUP BY ALL
)
SELECT seq, sink_table,
    CASE WHEN past_fields IS NULL THEN 'add' WHEN due_fields IS NULL THEN 'withdraw' ELSE 'replace' END AS action,
    past_fields, due_fields
FROM sent WHERE past_fields IS DISTINCT FROM due_fields
