WITH linked AS (
    SELECT *, lag(seq) OVER in_time AS previous_seq, lag(data) OVER in_time AS known
    FROM (FROM row_changes QUALIFY seq = min(seq) OVER (PARTITION BY payload))
    WINDOW in_time AS (PARTITION BY tbl, id ORDER BY ts, seq)
)
SELECT seq, field_name, tbl AS source_table, id, previous_seq, former[field_name] AS claimed_value,
    known[field_name] AS known_value
FROM (SELECT *, unnest(map_keys(former)) AS field_name FROM linked WHERE kind = 'update' AND previous_seq IS NOT NULL)
WHERE claimed_value IS DISTINCT FROM known_value
