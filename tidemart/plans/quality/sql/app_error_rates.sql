WITH codes AS (
    SELECT dt, vc, body ->> '$.err.error_code' AS code, count(*) AS uses FROM valid_logs WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT dt, vc, count(*) AS log_ct, count(*) FILTER (has_err) AS err_ct, err_ct / log_ct AS err_rate,
    count(DISTINCT mid) AS device_ct, count(DISTINCT mid) FILTER (has_err) AS err_device_ct,
    (SELECT first(code ORDER BY uses DESC, code) FROM codes
     WHERE codes.dt = valid_logs.dt AND codes.vc IS NOT DISTINCT FROM valid_logs.vc) AS top_error_code
FROM valid_logs GROUP BY dt, vc
