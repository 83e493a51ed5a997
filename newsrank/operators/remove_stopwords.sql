-- Each query's tokens without stopwords (stopwords trimmed of white space and lower-cased).
WITH stop AS (
    SELECT list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) AS words FROM stopwords
),
tokens AS (
    SELECT
        query_id,
        list_filter(
            list_transform(regexp_extract_all(query, '[A-Za-z0-9]+'), lambda t: lower(t)),
            lambda t: length(t) <= 20
                 AND length(regexp_replace(t, '[^0-9]', '', 'g')) <= 4
                 AND NOT regexp_matches(t, 'aaaa|bbbb|cccc|dddd|eeee|ffff|gggg|hhhh|iiii|jjjj|kkkk|llll|mmmm|nnnn|oooo|pppp|qqqq|rrrr|ssss|tttt|uuuu|vvvv|wwww|xxxx|yyyy|zzzz|0000|1111|2222|3333|4444|5555|6666|7777|8888|9999')
        ) AS tokens
    FROM queries
)
SELECT query_id, list_filter(tokens, lambda t: NOT list_contains(stop.words, t)) AS tokens
FROM tokens CROSS JOIN stop
