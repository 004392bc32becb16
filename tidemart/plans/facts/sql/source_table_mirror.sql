SELECT tbl AS source_table, id, seq, ts, kind AS change_type, list_count(map_values(data))::INT AS field_ct
FROM row_changes
QUALIFY row_number() OVER (PARTITION BY tbl, id ORDER BY ts DESC, seq DESC) = 1 AND kind <> 'delete'
