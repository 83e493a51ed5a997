-- Partition sizes of the deduplicated corpus (titled or not) by UTC publication month.
WITH latest AS (
    SELECT * FROM articles
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY published_date DESC NULLS LAST, title DESC NULLS LAST,
        article_url DESC NULLS LAST, author DESC NULLS LAST, (contents IS NOT NULL) DESC) = 1
)
SELECT
    CASE WHEN published_date IS NULL OR published_date = 0 THEN NULL
         ELSE date_trunc('month', make_timestamp(published_date * 1000))::DATE END AS month,
    count(*) AS n_articles,
    count(title) AS n_titled,
    count(*) FILTER (WHERE contents IS NULL) AS n_null_contents
FROM latest
GROUP BY ALL
