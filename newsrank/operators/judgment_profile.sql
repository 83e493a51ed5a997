-- Resolved judgment counts per queries row, with pairs naming no stored article.
WITH rows AS (SELECT DISTINCT query_id, doc_id, relevance, assessor, judged_at FROM judgments),
resolved AS (
    SELECT query_id, doc_id,
           first(relevance ORDER BY judged_at DESC, relevance DESC) AS relevance,
           min(relevance) <> max(relevance) AS disagree
    FROM rows GROUP BY query_id, doc_id
),
flagged AS (
    SELECT r.*, (SELECT count(*) FROM articles a WHERE a.id = r.doc_id) = 0 AS missing FROM resolved r
),
per_query AS (
    SELECT query_id,
           count(*) AS n_judged,
           sum(CASE WHEN relevance = 0 THEN 1 ELSE 0 END) AS n_rel0,
           sum(CASE WHEN relevance = 1 THEN 1 ELSE 0 END) AS n_rel1,
           sum(CASE WHEN relevance = 2 THEN 1 ELSE 0 END) AS n_rel2,
           sum(CASE WHEN missing THEN 1 ELSE 0 END) AS n_missing,
           sum(CASE WHEN disagree THEN 1 ELSE 0 END) AS n_disagree
    FROM flagged GROUP BY query_id
)
SELECT q.query_id,
       coalesce(p.n_judged, 0)::BIGINT AS n_judged,
       coalesce(p.n_rel0, 0)::BIGINT AS n_rel0,
       coalesce(p.n_rel1, 0)::BIGINT AS n_rel1,
       coalesce(p.n_rel2, 0)::BIGINT AS n_rel2,
       coalesce(p.n_missing, 0)::BIGINT AS n_missing,
       coalesce(p.n_disagree, 0)::BIGINT AS n_disagree
FROM queries q LEFT JOIN per_query p USING (query_id)
