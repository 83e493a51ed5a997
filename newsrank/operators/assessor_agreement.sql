-- Agreement of each pair of assessors over the (query, article) pairs both judged.
WITH rows AS (SELECT DISTINCT query_id, doc_id, relevance, assessor, judged_at FROM judgments),
labels AS (
    SELECT query_id, doc_id, assessor, first(relevance ORDER BY judged_at DESC, relevance DESC) AS relevance
    FROM rows GROUP BY query_id, doc_id, assessor
)
SELECT
    a.assessor AS assessor_a,
    b.assessor AS assessor_b,
    count(*) AS n_shared,
    sum(CASE WHEN a.relevance = b.relevance THEN 1 ELSE 0 END)::BIGINT AS n_agree,
    sum(CASE WHEN a.relevance = b.relevance THEN 1 ELSE 0 END) / count(*) AS agreement,
    sum(CASE WHEN abs(a.relevance - b.relevance) = 2 THEN 1 ELSE 0 END)::BIGINT AS n_far
FROM labels a JOIN labels b ON a.query_id = b.query_id AND a.doc_id = b.doc_id AND a.assessor < b.assessor
GROUP BY a.assessor, b.assessor
