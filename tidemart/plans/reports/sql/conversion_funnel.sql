WITH viewed AS (
    SELECT DISTINCT dt, uid, floor(ts / 1000) AS ts FROM page_views WHERE page_id = 'good_detail' AND uid IS NOT NULL
), carted AS (
    SELECT DISTINCT s.dt, uid, s.ts
    FROM viewed e JOIN cart_adds s ON s.dt = e.dt AND data['user_id'] = uid AND s.ts >= e.ts
), ordered AS (
    SELECT DISTINCT s.dt, uid, s.ts
    FROM carted e JOIN inserts s ON s.dt = e.dt AND data['user_id'] = uid AND s.ts >= e.ts
    WHERE tbl = 'order_info'
), paid AS (
    SELECT DISTINCT s.dt, uid FROM ordered e JOIN payments s ON s.dt = e.dt AND data['user_id'] = uid AND s.ts >= e.ts
)
SELECT dt, count(DISTINCT uid) AS view_user_ct,
    (SELECT count(DISTINCT uid) FROM carted WHERE carted.dt = viewed.dt) AS cart_user_ct,
    (SELECT count(DISTINCT uid) FROM ordered WHERE ordered.dt = viewed.dt) AS order_user_ct,
    (SELECT count(DISTINCT uid) FROM paid WHERE paid.dt = viewed.dt) AS pay_user_ct
FROM viewed GROUP BY dt
