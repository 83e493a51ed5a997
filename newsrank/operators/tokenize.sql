-- Each query's tokens: runs of ASCII letters and digits, lower-cased; tokens over 20 characters,
-- with over four digits, or with one character four or more times in a row are dropped.
SELECT
    query_id,
    list_filter(
        list_transform(regexp_extract_all(query, '[A-Za-z0-9]+'), lambda t: lower(t)),
        lambda t: length(t) <= 20
             AND length(regexp_replace(t, '[^0-9]', '', 'g')) <= 4
             AND NOT regexp_matches(t, 'aaaa|bbbb|cccc|dddd|eeee|ffff|gggg|hhhh|iiii|jjjj|kkkk|llll|mmmm|nnnn|oooo|pppp|qqqq|rrrr|ssss|tttt|uuuu|vvvv|wwww|xxxx|yyyy|zzzz|0000|1111|2222|3333|4444|5555|6666|7777|8888|9999')
    ) AS tokens
FROM queries
