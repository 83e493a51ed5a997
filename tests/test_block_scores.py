"""Scores by blocks equal scores of all matches, and searches store no table of all hits."""

import random

import pytest
from pyspark.sql import functions as F

from newsrank.functions.distance import far_from_all, titles_far_apart
from newsrank.operators import block_scores, ranking, scoring
from newsrank.operators.analysis import Analyzer
from newsrank.plans import search as plan
from tests.reference import greedy


@pytest.fixture(scope="module")
def corpus(spark):
    """An index of 60 documents, some of them equal, and queries with repeated and unknown terms."""
    rng = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta", "river", "stone"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(40)]
    rows = [(f"d{i:02d}", "".join(rng.choices("abcdefgh", k=8)), texts[i % 40]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id string, title string, text string")
    docs = docs.select("doc_id", "title", F.split("text", " ").alias("terms")).withColumn("doc_length", F.size("terms").cast("long"))
    index = plan.index_from_documents(docs)
    asked = [(1, ["alpha"]), (2, ["beta", "alpha", "beta"]), (3, ["nowhere", "river"]), (4, ["nowhere"]), (5, []), (6, words)]
    return index, spark.createDataFrame(asked, "query_id long, terms array<string>")


def every_score(index, asked):
    terms = scoring.query_terms(asked)
    return scoring.score_documents(scoring.score_query_terms(index.postings, index.lexicon, terms, index.corpus_stats()))


@pytest.mark.parametrize("size", [7, 1000])
def test_blocks_equal_scores_of_all_matches(corpus, size):
    index, asked = corpus
    tables, stats = (index.postings, index.lexicon, asked), index.corpus_stats()
    want = {tuple(r) for r in every_score(index, asked).collect()}
    assert {tuple(r) for r in block_scores.all_hits(*tables, stats, docs_in_block=size).collect()} == want

    best = {(q, d, s) for q, d, s in want if sum(r == q and (-x, e) < (-s, d) for r, e, x in want) < 5}
    assert {tuple(r) for r in block_scores.best_hits(*tables, stats, 5, docs_in_block=size).collect()} == best

    counts = {r.query_id: r.n_candidates for r in block_scores.count_candidates(*tables, stats, docs_in_block=size).collect()}
    assert counts == {q: sum(r == q for r, _, _ in want) for q, _, _ in want}


@pytest.mark.parametrize("size", [7, 1000])
def test_items_are_ranked_among_all_hits(corpus, size):
    index, _ = corpus
    asked = index.postings.groupBy(F.col("doc_id").alias("query_id")).agg(F.sort_array(F.collect_set("term")).alias("terms"))
    scores = [tuple(r) for r in every_score(index, asked).collect()]
    own = {q: s for q, d, s in scores if q == d}
    want = {
        (q, sum(r == q for r, _, _ in scores), 1 + sum(r == q and (-x, d) < (-s, q) for r, d, x in scores),
         sum(r == q and x == s and d != q for r, d, x in scores))
        for q, s in own.items()
    }
    with_own = asked.join(asked.sparkSession.createDataFrame(list(own.items()), "query_id string, own double"), "query_id")
    got = block_scores.rank_items(index.postings, index.lexicon, with_own, index.corpus_stats(), docs_in_block=size)
    assert {tuple(r) for r in got.collect()} == want


def test_search_stores_no_table_of_all_hits(spark, corpus, monkeypatch):
    index, _ = corpus
    stored = []

    def counted(df, name, put=ranking.materialize):
        stored.append((table := put(df, name)).count())
        return table

    for module in (ranking, plan, block_scores):
        monkeypatch.setattr(module, "materialize" if hasattr(module, "materialize") else "materialize_table", counted)
    queries = spark.createDataFrame([(1, "alpha"), (2, "alpha beta")], "query_id long, query string")
    found = plan.search(index, queries, Analyzer(), k=2, batch=20).collect()
    assert len(found) == 4 and max(stored) <= 2


@pytest.mark.parametrize("size", [7, 1000])
def test_best_hits_by_title_are_the_best_of_each_title(corpus, size):
    index, asked = corpus
    titles = index.docs.select("doc_id", F.when(F.col("doc_id") > "d05", F.substring("title", 1, 1)).alias("title"))
    title_of = {d: t or "" for d, t in titles.collect()}
    scores = sorted(every_score(index, asked).collect(), key=lambda r: (r.query_id, -r.score, r.doc_id))
    firsts = {}
    for r in scores:
        firsts.setdefault((r.query_id, title_of[r.doc_id]), tuple(r))
    for most in (3, None):
        want = {h for h in firsts.values() if most is None or sum(o[0] == h[0] and (-o[2], o[1]) < (-h[2], h[1]) for o in firsts.values()) < most}
        got = block_scores.best_hits(index.postings, index.lexicon, asked, index.corpus_stats(), most, docs_in_block=size, titles=titles)
        assert {tuple(r) for r in got.collect()} == want


def test_copies_of_a_title_leave_no_query_unfinished(spark, monkeypatch):
    rows = [(f"d{i:03d}", "the same headline" if i < 90 else f"{i}" * 5, ["alpha"] * (1 + (i < 90)), 3) for i in range(100)]
    index = plan.index_from_documents(spark.createDataFrame(rows, "doc_id string, title string, terms array<string>, doc_length long"))
    monkeypatch.setattr(plan, "score_queries", lambda *_: pytest.fail("all hits of a query were asked for"))
    queries = spark.createDataFrame([(1, "alpha")], "query_id long, query string")
    found = plan.search(index, queries, Analyzer(), k=3, batch=9).collect()
    assert len(found) == 3 and sum(r.title == "the same headline" for r in found) == 1


@pytest.mark.parametrize("threshold", [0.0, 0.5])
def test_near_copies_do_not_make_the_filter_store_all_hits(spark, monkeypatch, threshold):
    """Made-up titles: 300 differ in two letters from one of three headlines, and come before all others."""
    rng = random.Random(3)
    heads = ["".join(rng.choices("abcdefghij", k=30)) for _ in range(3)]
    near = [heads[i % 3][:-2] + f"{i % 90:02d}" for i in range(300)]
    titles = near + ["".join(rng.choices("klmnopqrstuvw", k=rng.randint(0, 30))) for _ in range(40)]
    rows = [(f"d{i * 7 % 340:03d}", t, ["alpha"] * 9 + ["beta"] * (1 + i // 60), 10 + i // 60) for i, t in enumerate(titles)]
    index = plan.index_from_documents(spark.createDataFrame(rows, "doc_id string, title string, terms array<string>, doc_length long"))
    stored = []

    def counted(df, name, put=ranking.materialize):
        stored.append((name, (table := put(df, name)).count()))
        return table

    monkeypatch.setattr(plan, "materialize_table", counted)
    queries = spark.createDataFrame([(1, "alpha"), (2, "beta alpha")], "query_id long, query string")
    found = plan.search(index, queries, Analyzer(), k=8, batch=9, threshold=threshold).collect()

    titled = {r[0]: r[1] for r in rows}
    asked = queries.select("query_id", F.split("query", " ").alias("terms"))
    for q in (1, 2):
        hits = [(r.doc_id, r.score, titled[r.doc_id]) for r in every_score(index, asked).collect() if r.query_id == q]
        assert [r.doc_id for r in sorted(found) if r.query_id == q] == [d for d, _, _ in greedy(hits, 8, threshold)]
    later = [n for name, n in stored if name == "next-hits"]
    assert all(n <= 2 * 10 for n in later) and bool(later) == (threshold > 0)


def test_title_filter_in_blocks_equals_the_one_in_columns(spark):
    rng = random.Random(4)
    # Made-up titles from few letters, some outside ASCII or empty.
    titles = ["".join(rng.choices("ab é😀", k=rng.randint(0, 9))) for _ in range(80)]
    pairs = spark.createDataFrame([(a, b) for a in titles for b in titles[:20]], "a string, b string")
    for threshold in (0.3, 0.5, 0.7, 1.0):
        far = {(r.a, r.b): r.far for r in pairs.select("a", "b", titles_far_apart(F.col("a"), F.col("b"), threshold).alias("far")).collect()}
        for b in titles[:20]:
            assert far_from_all(titles, [b], threshold).tolist() == [far[a, b] for a in titles]


def test_each_threshold_of_a_query_goes_on_from_its_own_hits(spark):
    """Made-up titles: 60 near copies of two headlines come before ten others."""
    titles = [("abcdefghij", "klmnopqrst")[i % 2] + f"{i:02d}" for i in range(60)] + [c * 12 for c in "ABCDEFGHIJ"]
    rows = [(f"d{i:02d}", t, ["alpha"], 1) for i, t in enumerate(titles)]
    index = plan.index_from_documents(spark.createDataFrame(rows, "doc_id string, title string, terms array<string>, doc_length long"))
    asked, stats = spark.createDataFrame([(1, ["alpha"])], "query_id long, terms array<string>"), index.corpus_stats()
    best = plan.best_of_queries(index, asked, stats, 10, by_title=True)
    best = best.withColumn("threshold", F.explode(F.array(F.lit(0.1), F.lit(0.5))))
    rest = plan.next_of_queries(index, asked, stats, index.docs, threshold="threshold", batch=9)
    found = ranking.diversify_best(best, rest, index.docs, 11, "threshold", 9).collect()
    for threshold in (0.1, 0.5):
        got = [r.doc_id for r in sorted(found, key=lambda r: r["rank"]) if r.threshold == threshold]
        assert got == [d for d, _, _ in greedy([(r[0], 1.0, r[1]) for r in rows], 11, threshold)]
