-- Every rule each articles row breaks; repeated rows give repeated findings.
WITH counted AS (
    SELECT a.*, c.n_rows
    FROM articles a JOIN (SELECT id, count(*) AS n_rows FROM articles GROUP BY id) c USING (id)
)
SELECT id, 'null_title' AS rule FROM counted WHERE title IS NULL
UNION ALL
SELECT id, 'empty_title' FROM counted WHERE title IS NOT NULL AND regexp_replace(title, '^\s+|\s+$', '', 'g') = ''
UNION ALL
SELECT id, 'null_contents' FROM counted WHERE contents IS NULL
UNION ALL
SELECT id, 'no_paragraphs' FROM counted
WHERE contents IS NOT NULL
  AND NOT coalesce(list_bool_or(list_transform(contents, lambda b: coalesce(lower(b.subtype) = 'paragraph', false))), false)
UNION ALL
SELECT id, 'null_block' FROM counted WHERE coalesce(list_bool_or(list_transform(contents, lambda b: b IS NULL)), false)
UNION ALL
SELECT id, 'missing_date' FROM counted WHERE published_date IS NULL OR published_date = 0
UNION ALL
SELECT id, 'duplicate_id' FROM counted WHERE n_rows > 1
