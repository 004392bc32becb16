WITH browsing AS (
    SELECT uid AS user_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS day_ct, count(*) AS view_ct
    FROM page_views WHERE uid IS NOT NULL GROUP BY uid
), streaks AS (
    SELECT uid, count(DISTINCT dt) AS day_ct
    FROM (SELECT *, dt - (dense_rank() OVER (PARTITION BY uid ORDER BY dt))::INT AS streak FROM page_views)
    GROUP BY uid, streak
), channels AS (
    SELECT uid, ch, count(*) AS view_ct FROM page_views WHERE ch IS NOT NULL GROUP BY ALL
), buying AS (
    SELECT user_id, count(*) AS placed_ct, sum(money['total_amount']) AS spent FROM placed_orders
    WHERE user_id IS NOT NULL GROUP BY ALL
), users AS (FROM browsing FULL JOIN buying USING (user_id))
SELECT user_id, first_dt, last_dt, coalesce(day_ct, 0) AS active_day_ct,
    (SELECT coalesce(max(s.day_ct), 0) FROM streaks s WHERE uid = user_id) AS longest_streak,
    coalesce(view_ct, 0) AS pv_ct,
    (SELECT first(ch ORDER BY c.view_ct DESC, ch) FROM channels c WHERE uid = user_id) AS main_ch,
    coalesce(placed_ct, 0) AS order_ct, coalesce(spent, 0)::DECIMAL(18, 2) AS order_amount
FROM users
