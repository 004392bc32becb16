SELECT seq, field_name, tbl AS source_table, id, ts, former[field_name] AS old_value, data[field_name] AS new_value,
    CASE sign(TRY_CAST(regexp_extract(new_value, '^-?\d+(\.\d+)?$') AS DECIMAL(37, 12))
            - TRY_CAST(regexp_extract(old_value, '^-?\d+(\.\d+)?$') AS DECIMAL(37, 12)))
        WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same' END AS direction
FROM (SELECT *, unnest(map_keys(former)) AS field_name FROM shop WHERE kind = 'update')
