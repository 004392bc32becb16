WITH records AS (
    SELECT 'err' AS topic, seq, 0 AS pos, NULL AS item, body ->> '$.err.error_code' AS detail FROM valid_logs
    WHERE has_err
    UNION ALL SELECT 'start', seq, 0, NULL, body ->> '$.start.entry' FROM valid_logs WHERE has_start
    UNION ALL SELECT 'page', seq, 0, item, page_id FROM page_views
    UNION ALL SELECT 'display', seq, generate_subscripts(displays, 1), unnest(displays) ->> '$.item', page_id
    FROM page_views
    UNION ALL
    SELECT 'action', seq, generate_subscripts(actions, 1), unnest(actions) ->> '$.item',
        unnest(actions) ->> '$.action_id'
    FROM page_views
)
SELECT topic, seq, pos::INT AS pos, mid, ts, is_new, records.item, detail FROM records JOIN repaired_logs USING (seq)
