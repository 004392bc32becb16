WITH uniques AS (
    SELECT *, epoch_ms(lag(dt) OVER (PARTITION BY uid ORDER BY seq) + 7) - 28800000 AS away_after
    FROM logins QUALIFY seq = min(seq) OVER (PARTITION BY uid, dt)
)
SELECT stt, edt, cur_date, count(*) FILTER (ts > away_after) AS back_ct, count(*) AS uu_ct FROM uniques GROUP BY ALL
