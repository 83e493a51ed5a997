-- Deduplicated articles (latest published_date, null oldest, then greatest title) per UTC month and type.
WITH latest AS (
    SELECT * FROM articles
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY published_date DESC NULLS LAST, title DESC NULLS LAST,
        article_url DESC NULLS LAST, author DESC NULLS LAST) = 1
)
SELECT
    CASE WHEN published_date IS NULL OR published_date = 0 THEN NULL
         ELSE date_trunc('month', make_timestamp(published_date * 1000))::DATE END AS month,
    type,
    count(*) AS n_articles,
    count(title) AS n_titled,
    count(DISTINCT author) AS n_authors
FROM latest
GROUP BY ALL
