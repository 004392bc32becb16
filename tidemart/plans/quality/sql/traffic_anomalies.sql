WITH counts AS (
    SELECT date_trunc('hour', window_time) AS started, count(*) AS views FROM page_views GROUP BY ALL
), judged AS (
    SELECT slot, (SELECT coalesce(sum(views), 0)::BIGINT FROM counts WHERE started = slot) AS pv_ct,
        (SELECT coalesce(sum(views), 0) / 7 FROM counts
         WHERE hour(started) = hour(slot) AND slot::DATE - started::DATE BETWEEN 1 AND 7) AS usual
    FROM (SELECT unnest(generate_series(min(started) + INTERVAL 7 DAY, max(started), INTERVAL 1 HOUR)) AS slot
          FROM (SELECT date_trunc('hour', epoch_ms(epoch_ms(arrived) + 28800000)) AS started FROM topic_log))
)
SELECT slot::DATE AS dt, hour(slot)::INT AS hour_no,
    CASE WHEN pv_ct >= 2 * usual THEN 'surge' WHEN 2 * pv_ct <= usual THEN 'drop' END AS kind,
    pv_ct, usual AS usual_pv_ct
FROM judged WHERE kind IS NOT NULL AND abs(pv_ct - usual) > 4 * sqrt(greatest(usual, 1))
