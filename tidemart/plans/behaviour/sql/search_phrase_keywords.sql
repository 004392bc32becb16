SELECT item AS phrase, keyword, list_position(words, keyword) AS first_pos, count(*) AS search_ct FROM search_keywords
GROUP BY ALL
