-- Deduplicated articles per individual author, joint bylines split on semicolons.
WITH latest AS (
    SELECT * FROM articles
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY published_date DESC NULLS LAST, title DESC NULLS LAST,
        article_url DESC NULLS LAST, author DESC NULLS LAST) = 1
),
named AS (
    SELECT id, published_date,
           list_filter(list_transform(string_split(author, ';'), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> '') AS names
    FROM latest WHERE author IS NOT NULL
),
credits AS (
    SELECT id, published_date, len(names) AS n_names, unnest(list_distinct(names)) AS author FROM named
)
SELECT
    author,
    count(DISTINCT id) AS n_articles,
    count(DISTINCT CASE WHEN n_names = 1 THEN id END) AS n_solo,
    min(CASE WHEN published_date <> 0 THEN published_date END) AS first_published,
    max(CASE WHEN published_date <> 0 THEN published_date END) AS last_published
FROM credits
GROUP BY author
