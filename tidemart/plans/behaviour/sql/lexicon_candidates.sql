WITH runs AS (
    SELECT unnest(regexp_extract_all(item, '[\x{4e00}-\x{9fff}]+')) AS run FROM searches
), known AS (
    SELECT coalesce(string_agg(word, '|' ORDER BY length(word) DESC), ' ') AS pattern
    FROM search_lexicon WHERE regexp_full_match(word, '[\x{4e00}-\x{9fff}]{2,}')
), leftovers AS (
    SELECT run, unnest(list_distinct(string_split(regexp_replace(run, pattern, ' ', 'g'), ' '))) AS word
    FROM (SELECT DISTINCT run FROM runs), known
)
SELECT word, count(*) AS use_ct, count(DISTINCT run) AS context_ct, count(*) FILTER (word = run) AS alone_ct
FROM runs JOIN leftovers USING (run) WHERE length(word) > 1 GROUP BY word HAVING context_ct > 1
