WITH moves AS (
    SELECT (row_number() OVER visit)::INT AS step_no, page_id AS source_page, lead(page_id) OVER visit AS target_page
    FROM distinct_views WHERE sid IS NOT NULL AND page_id IS NOT NULL
    WINDOW visit AS (PARTITION BY mid, sid ORDER BY ts, seq)
)
SELECT *, count(*) AS move_ct, count(*) / sum(count(*)) OVER (PARTITION BY step_no, source_page) AS move_share
FROM moves GROUP BY step_no, source_page, target_page
