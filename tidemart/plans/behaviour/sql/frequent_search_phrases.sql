WITH typed AS (
    SELECT translate(trim(item, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS phrase
    FROM searches
)
SELECT phrase, count(*) AS search_ct, (sum(count(*)) OVER ())::BIGINT AS total_ct
FROM typed WHERE phrase <> '' GROUP BY phrase QUALIFY search_ct * 200 >= total_ct
