"""Reports, explanations, evaluation and profiles against plain-Python versions."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsrank import jobs
from tests.reference import terms, title_distance


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def results(spark, odd):
    return [tuple(r) for r in jobs.search(spark, odd).collect()]


def test_reports_round_trip(spark, odd, results):
    got = {r.query: r for r in jobs.search_reports(spark, odd).collect()}
    by_text = {}
    for qid, query, rank, doc, score, title in results:
        by_text.setdefault(query, {})[rank] = (doc, score, title)
    assert set(got) == set(by_text)
    for query, hits in by_text.items():
        lines = [query] + [f"  {r}:{d} {repr(s)} {'null' if t is None else t}" for r, (d, s, t) in sorted(hits.items())]
        assert got[query].report == "\n".join(lines)
        assert got[query].report_key == query.replace(" ", "_")


def test_collect_rankings_hold_all_hits(spark, odd, results):
    rows = jobs.collect_rankings(spark, odd).collect()
    assert sum(len(r.results) for r in rows) == len(results)
    for r in rows:
        assert [h.rank for h in r.results] == list(range(1, len(r.results) + 1))


def test_explanations_add_up(spark, odd, results):
    scores = {(q, rank): s for q, _, rank, _, s, _ in results}
    parts = {}
    for r in jobs.score_explanations(spark, odd).collect():
        parts[(r.query_id, r.rank)] = parts.get((r.query_id, r.rank), 0.0) + r.contribution
    assert set(parts) == set(scores)
    for key, total in parts.items():
        assert total == pytest.approx(scores[key], rel=1e-9, abs=1e-12)


def test_title_distances_of_top_ten(spark, odd):
    rows = jobs.title_distances(spark, odd).collect()
    ranked = {}
    for r in jobs.rank_results(spark, odd).where("rank <= 10").collect():
        ranked.setdefault(r.query_id, []).append(r.doc_id)
    arts = pd.read_parquet(os.path.join(odd, "articles.parquet"))
    titles = {r.doc_id: r.title for r in jobs.analyze_documents(spark, odd).collect()}
    assert len(rows) == sum(len(v) * (len(v) - 1) // 2 for v in ranked.values())
    for r in rows:
        assert r.distance == pytest.approx(title_distance(titles[r.doc_a], titles[r.doc_b]))
        assert r.is_near_duplicate == (r.distance < 0.5)
    assert len(arts)


def python_eval(hits, labels, judged_queries):
    out = {}
    for q in judged_queries:
        qh = sorted(h for h in hits if h[0] == q)
        lab = {d: rel for (qq, d), rel in labels.items() if qq == q}
        rels = [lab.get(d, 0) for _, _, d in qh]
        n_rel = sum(1 for v in lab.values() if v >= 1)
        ideal = sorted(lab.values(), reverse=True)[:10]
        idcg = sum((2 ** v - 1) / math.log2(i + 2) for i, v in enumerate(ideal))
        dcg = sum((2 ** v - 1) / math.log2(r + 1) for (_, r, _), v in zip(qh, rels))
        found, ap = 0, 0.0
        for (_, r, _), v in zip(qh, rels):
            if v >= 1:
                found += 1
                ap += found / r
        out[q] = (len(qh), sum(v >= 1 for v in rels) / 10, dcg / idcg if n_rel else None, ap / n_rel if n_rel else None)
    return out


def test_evaluation_matches_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    hits = [(r.query_id, r.rank, r.doc_id) for r in jobs.search(spark, folder).collect()]
    labels = {(r.query_id, r.doc_id): r.relevance for r in jobs.resolve_judgments(spark, folder).collect()}
    judged = {q for q, _ in labels}
    want = python_eval(hits, labels, judged)
    got = {r.query_id: (r.n_hits, r.p_at_10, r.ndcg_at_10, r.ap) for r in jobs.evaluate_rankings(spark, folder).collect()}
    assert set(got) == set(want)
    for q, w in want.items():
        for a, b in zip(got[q], w):
            assert a == pytest.approx(b) if b is not None else a is None


def test_query_profiles(spark, odd):
    stop = {w.strip().lower() for w in pd.read_parquet(os.path.join(odd, "stopwords.parquet"))["word"]}
    queries = pd.read_parquet(os.path.join(odd, "queries.parquet"))
    cf = {r.term: r.cf for r in jobs.collection_frequencies(spark, odd).collect()}
    got = {r.query: r for r in jobs.query_log_profile(spark, odd).collect()}
    for text, group in queries.groupby("query"):
        qt = terms(text, stop)
        r = got[text]
        assert (r.n_ids, r.n_terms, r.n_unknown, r.is_empty) == (len(group), len(qt), sum(t not in cf for t in qt), not qt)
    counts = {r.query_id: r for r in jobs.candidate_counts(spark, odd).collect()}
    assert set(counts) == set(queries["query_id"])
    kept = {}
    for r in jobs.search(spark, odd).collect():
        kept[r.query_id] = kept.get(r.query_id, 0) + 1
    for q, r in counts.items():
        assert r.n_kept == kept.get(q, 0)
        assert r.n_kept <= r.n_candidates or r.n_candidates == 0


def test_corpus_profiles(spark, odd):
    docs = jobs.analyze_documents(spark, odd).collect()
    n = len(docs)
    hist = sorted(tuple(r) for r in jobs.doc_length_histogram(spark, odd).collect())
    buckets = {}
    for d in docs:
        buckets[d.doc_length // 50 * 50] = buckets.get(d.doc_length // 50 * 50, 0) + 1
    cum, want = 0, []
    for b in sorted(buckets):
        cum += buckets[b]
        want.append((b, buckets[b], cum / n))
    assert [(a, b) for a, b, _ in hist] == [(a, b) for a, b, _ in want]
    assert all(x[2] == pytest.approx(y[2]) for x, y in zip(hist, want))
    cf = {}
    for d in docs:
        for t in d.terms:
            cf[t] = cf.get(t, 0) + 1
    top = sorted(cf.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = jobs.top_terms(spark, odd).orderBy("rank").collect()
    assert [(r.term, r.cf) for r in got] == top
    parts = jobs.partition_corpus_by_month(spark, odd).agg(F.sum("n_articles")).collect()[0][0]
    assert parts == pd.read_parquet(os.path.join(odd, "articles.parquet"))["id"].nunique()


def test_vocabulary_growth_stems_the_corpus_once(spark, odd):
    grown = jobs.vocabulary_growth(spark, odd)
    assert "EvalPython" not in grown._jdf.queryExecution().toString()
    months = grown.orderBy("month").collect()
    assert months and all(r.n_new_terms <= r.n_terms_seen <= r.vocabulary for r in months)
