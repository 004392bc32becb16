WITH counts AS (SELECT dt, keyword, count(*) AS uses FROM search_keywords WHERE keyword IS NOT NULL GROUP BY ALL)
SELECT today.dt, (row_number() OVER (PARTITION BY today.dt ORDER BY today.uses DESC, today.keyword))::INT AS rank_no,
    today.keyword, today.uses AS keyword_count, coalesce(yesterday.uses, 0) AS previous_count
FROM counts today LEFT JOIN counts yesterday ON yesterday.dt = today.dt - 1 AND yesterday.keyword = today.keyword
QUALIFY rank_no <= 20
