WITH cohorts AS (
    SELECT id, min(dt) AS cohort_dt, unnest(range(1, 8))::INT AS day_offset
    FROM row_changes WHERE tbl = 'user_info' AND kind = 'insert' GROUP BY id
)
SELECT cohort_dt, day_offset, count(*) AS cohort_ct, count(uid) AS retained_ct,
    retained_ct / cohort_ct AS retention_rate
FROM cohorts LEFT JOIN (SELECT DISTINCT uid, dt FROM logins) ON uid = id AND dt = cohort_dt + day_offset
GROUP BY cohort_dt, day_offset
