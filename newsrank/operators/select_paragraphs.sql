-- Each article row with the content of its first five paragraph blocks (subtype 'paragraph', any case).
SELECT
    id,
    title,
    coalesce(list_transform(list_filter(contents, lambda b: lower(b.subtype) = 'paragraph'), lambda b: b.content)[1:5], []) AS paragraphs
FROM articles
