SELECT stt, edt, cur_date, vc, ch, ar, is_new, count(*) FILTER (seq = first_seq) AS uv_ct,
    count(*) FILTER (last_page_id IS NULL) AS sv_ct, count(*) AS pv_ct, coalesce(sum(during_time), 0)::BIGINT AS dur_sum
FROM (SELECT *, min(seq) OVER (PARTITION BY mid, dt) AS first_seq FROM repaired_logs WHERE NOT has_start)
GROUP BY ALL
