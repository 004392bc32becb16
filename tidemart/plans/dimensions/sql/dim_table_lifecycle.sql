WITH sinks AS (
    SELECT sink_table, last(op ORDER BY arrived, seq) <> 'd' AS active,
        count(*) FILTER (op NOT IN ('r', 'c')) AS reset_ct,
        timezone('UTC', max(arrived) FILTER (op NOT IN ('r', 'c'))) AS last_reset
    FROM dimension_events WHERE sink_table IS NOT NULL GROUP BY sink_table
), sizes AS (
    SELECT dim_table AS sink_table, count(DISTINCT row_key) AS row_ct
    FROM (FROM dim_store UNION ALL FROM dim_base) GROUP BY dim_table
)
SELECT sinks.*, coalesce(row_ct, 0) AS stored_row_ct,
    CASE WHEN reset_ct = 0 THEN stored_row_ct ELSE 0 END AS kept_row_ct
FROM sinks LEFT JOIN sizes USING (sink_table)
