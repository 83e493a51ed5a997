-- One label per judged (query, article): the latest judgment, the highest label among equal times.
WITH rows AS (SELECT DISTINCT query_id, doc_id, relevance, assessor, judged_at FROM judgments)
SELECT
    query_id,
    doc_id,
    first(relevance ORDER BY judged_at DESC, relevance DESC) AS relevance,
    count(*) AS n_judgments,
    min(relevance) <> max(relevance) AS disagree
FROM rows
GROUP BY query_id, doc_id
