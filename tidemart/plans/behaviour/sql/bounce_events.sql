SELECT seq, mid, ts, page_id, ch,
    CASE WHEN (lead(ts) OVER device - ts > 10000) IS NOT FALSE THEN 'timeout'
         WHEN lead(last_page_id) OVER device IS NULL THEN 'new_entry' END AS reason
FROM distinct_views WINDOW device AS (PARTITION BY mid ORDER BY ts, seq)
QUALIFY last_page_id IS NULL AND reason IS NOT NULL
