SELECT stt, edt, dt::VARCHAR AS cur_date, keyword, count(*) AS keyword_count FROM search_keywords GROUP BY ALL
