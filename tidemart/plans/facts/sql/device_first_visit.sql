SELECT mid, first_dt, count(*) AS log_ct, count(*) FILTER (is_new = '1') AS claimed_new_ct,
    count(*) FILTER (is_new = '1' AND dt <> first_dt) AS repaired_ct,
    count(*) FILTER (coalesce(is_new, '') NOT IN ('0', '1')) AS bad_flag_ct
FROM valid_logs LEFT JOIN first_days USING (mid) GROUP BY mid, first_dt
