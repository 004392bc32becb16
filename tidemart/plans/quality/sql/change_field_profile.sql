SELECT tbl AS source_table, field_name, count(*) AS present_ct, count(*) - count(text) AS null_ct,
    count(DISTINCT text) AS distinct_ct, max(length(text))::INT AS max_length,
    timezone('UTC', min(arrived)) AS first_arrived, timezone('UTC', max(arrived)) AS last_arrived
FROM (SELECT tbl, arrived, unnest(map_keys(data)) AS field_name, unnest(map_values(data)) AS text FROM shop)
WHERE tbl IS NOT NULL GROUP BY ALL
