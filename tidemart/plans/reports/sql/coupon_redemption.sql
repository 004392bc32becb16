WITH uses AS (
    SELECT data['coupon_id'] AS coupon_id, data['user_id'] AS user_id,
        TRY_CAST(regexp_extract(data['get_time'], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) AS claimed,
        TRY_CAST(regexp_extract(data['used_time'], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) AS used
    FROM row_changes WHERE tbl = 'coupon_use'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1 AND kind <> 'delete'
)
SELECT coupon_id, claimed::DATE AS dt, count(*) AS claimed_ct, count(DISTINCT user_id) AS user_ct,
    count(used) AS used_ct, count(used) / count(*) AS redemption_rate,
    avg(epoch(used) - epoch(claimed)) AS avg_seconds_to_use
FROM uses WHERE coupon_id IS NOT NULL AND claimed IS NOT NULL GROUP BY ALL
