-- For input that comes as one batch, in which nothing is late.
WITH views AS (
    SELECT *, seq = min(seq) OVER (PARTITION BY mid, dt) AS first_today,
        max(least(ts, epoch_ms(arrived))) OVER () - 3000 AS watermark
    FROM repaired_logs WHERE NOT has_start
)
SELECT stt, edt, cur_date, vc, ch, ar, is_new, count(*) FILTER (first_today) AS uv_ct,
    count(*) FILTER (last_page_id IS NULL) AS sv_ct, count(*) AS pv_ct,
    coalesce(sum(during_time), 0)::BIGINT AS dur_sum, (window_start + 10) * 1000 > watermark AS is_open
FROM views GROUP BY ALL
