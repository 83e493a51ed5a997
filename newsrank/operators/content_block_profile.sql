-- Content blocks grouped by (type, subtype) as stored, null elements in their own row.
SELECT
    b.type AS block_type,
    b.subtype AS subtype,
    (b IS NULL) AS is_null_block,
    count(*) AS n_blocks,
    count(DISTINCT id) AS n_articles,
    sum(CASE WHEN b IS NOT NULL AND b.content IS NULL THEN 1 ELSE 0 END)::BIGINT AS n_null_content,
    avg(length(b.content)) AS avg_content_length
FROM (SELECT id, unnest(contents) AS b FROM articles)
GROUP BY ALL
