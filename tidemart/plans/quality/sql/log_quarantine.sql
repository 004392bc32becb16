SELECT seq,
    CASE WHEN body IS NULL THEN 'malformed' WHEN NOT (has_page OR has_start) THEN 'no_body'
         WHEN mid IS NULL THEN 'no_mid' WHEN ts IS NULL THEN 'no_ts' END AS reason,
    payload
FROM logs WHERE reason IS NOT NULL
