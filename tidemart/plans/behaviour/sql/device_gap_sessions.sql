WITH opened AS (
    SELECT *, (ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) >= 1800000) IS NOT FALSE AS opens FROM page_views
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pv_ct, coalesce(sum(during_time), 0)::BIGINT AS dur_sum
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY mid ORDER BY ts) AS visit FROM opened) GROUP BY mid, visit
