WITH firsts AS (
    SELECT *, CASE WHEN tbl IN ('order_detail', 'order_info') THEN id ELSE data['order_detail_id'] END AS link
    FROM inserts WHERE link IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY tbl, link)
), joined AS (
    SELECT d.id, o.id AS order_id, o.data['user_id'] AS user_id, d.data['split_total_amount'] AS split_total_amount,
        greatest(d.seq, o.seq) AS issued, a.seq AS activity_seq, a.data AS activity, c.seq AS coupon_seq,
        c.data AS coupon
    FROM firsts d
    JOIN firsts o ON o.tbl = 'order_info' AND o.link = d.data['order_id']
    LEFT JOIN firsts a ON a.tbl = 'order_detail_activity' AND a.link = d.id
    LEFT JOIN firsts c ON c.tbl = 'order_detail_coupon' AND c.link = d.id
    WHERE d.tbl = 'order_detail'
), issues AS (
    SELECT id, seq, '+' AS op, order_id, user_id,
        CASE WHEN activity_seq <= seq THEN activity['activity_id'] END AS activity_id,
        CASE WHEN coupon_seq <= seq THEN coupon['coupon_id'] END AS coupon_id, split_total_amount
    FROM (SELECT *, unnest([issued, activity_seq, coupon_seq]) AS seq FROM joined) WHERE seq >= issued
), retractions AS (
    SELECT * REPLACE (lead(seq) OVER (PARTITION BY id ORDER BY seq) AS seq, '-' AS op) FROM issues
)
SELECT * FROM issues UNION ALL SELECT * FROM retractions WHERE seq IS NOT NULL
