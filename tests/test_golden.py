"""The nine-article corpus: analysis, statistics and rankings in both arithmetic modes.

The articles are made up for the test; expected values were worked out by hand from
the model's definition.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from newsrank.operators.analysis import Analyzer, analyze_documents
from newsrank.operators.index import CorpusStats
from newsrank.plans.search import build_index, search
from newsrank.sources.articles import read_articles, read_queries

ARTICLES = [
    {"id": "a1", "title": "James Bond returns", "contents": [{"subtype": "paragraph", "content": "The Bond film opens in London"}, {"subtype": "paragraph", "content": "Bond fans cheer"}]},
    {"id": "a2", "title": "James Bond returned", "contents": [{"subtype": "paragraph", "content": "The film opens in Berlin"}]},
    {"id": "a3", "title": "Bond markets slump", "contents": [{"subtype": "paragraph", "content": "Finance chiefs sell stock"}, {"subtype": "paragraph", "content": "Banks report weak profit"}]},
    {"id": "a4", "title": "Facebook IPO", "published_date": 1337342400000, "contents": [None, {"type": "date", "content": 1337342400000}, {"subtype": "image", "content": "finance", "imageHeight": 480, "extra": 1}, {"subtype": "PARAGRAPH", "content": "Facebook stock jumps on the IPO"}]},
    {"id": "a5", "title": None, "contents": [{"subtype": "paragraph", "content": "bond bond finance"}]},
    {"id": "a6", "title": "Garden diary", "contents": [{"type": "kicker", "content": "Home"}] + [{"subtype": "paragraph", "content": w} for w in ("tulip", "fern", "moss", "oak", "elm", "finance")]},
    {"id": "a7", "title": "Finance", "contents": None},
    {"id": "a8", "title": "", "contents": []},
    {"id": "a9", "title": "Banks fund tech stock", "contents": [{"subtype": "paragraph", "content": "Banks financing <span>Facebook</span>"}]},
]

QUERIES = ["finance", "on Facebook IPO", "james bond", "bond bond finance", "ipo zebra", "zebra", "the of"]

EXPECTED = {
    "truncated": {
        "finance": [("a9", 0.654152), ("a3", 0.571292), ("a7", 0.0)],
        "on Facebook IPO": [("a4", 0.967891), ("a9", 0.327076)],
        "james bond": [("a1", 0.778640), ("a3", 0.079035)],
        "bond bond finance": [("a1", 0.359736), ("a3", 0.295810), ("a9", 0.218051), ("a7", 0.0)],
        "ipo zebra": [("a4", 0.558020)],
    },
    "exact": {
        "finance": [("a9", 0.841384), ("a3", 0.767132), ("a7", 0.0)],
        "on Facebook IPO": [("a4", 1.046828), ("a9", 0.420692)],
        "james bond": [("a1", 0.925984), ("a3", 0.231300)],
        "bond bond finance": [("a3", 0.564111), ("a1", 0.540293), ("a9", 0.280461), ("a7", 0.0)],
        "ipo zebra": [("a4", 0.566745)],
    },
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    with open(folder / "articles.jsonl", "w") as f:
        for a in ARTICLES:
            f.write(json.dumps(a) + "\n")
    with open(folder / "queries.txt", "w") as f:
        f.write("\n".join(QUERIES) + "\n")
    articles = read_articles(spark, str(folder / "articles.jsonl"))
    queries = read_queries(spark, str(folder / "queries.txt")).withColumn(
        "query_id", F.monotonically_increasing_id()
    )
    stop = spark.createDataFrame([(w,) for w in ("the", "in", "on", "of")], "word string")
    analyzer = Analyzer.from_table(stop)
    return articles, queries, analyzer


def test_document_lengths_and_stats(corpus):
    articles, _, analyzer = corpus
    docs = {r.doc_id: r for r in analyze_documents(articles, analyzer).collect()}
    lengths = {k: v.doc_length for k, v in docs.items()}
    assert lengths == {"a1": 10, "a2": 6, "a3": 11, "a4": 6, "a6": 7, "a7": 1, "a8": 0, "a9": 9}
    assert "jame" in docs["a1"].terms and "span" in docs["a9"].terms
    index = build_index(articles, analyzer)
    assert CorpusStats.of(index.stats) == CorpusStats(8, 50)
    cf = {r.term: r.cf for r in index.lexicon.collect()}
    assert (cf["bond"], cf["financ"], cf["facebook"], cf["jame"], cf["ipo"]) == (5, 3, 3, 2, 2)
    assert len(cf) == 32
    assert index.postings.count() == 44


@pytest.mark.parametrize("mode", ["truncated", "exact"])
def test_rankings(corpus, mode):
    articles, queries, analyzer = corpus
    index = build_index(articles, analyzer)
    rows = search(index, queries, analyzer, arithmetic=mode).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.query, r.rank)):
        got.setdefault(r.query, []).append((r.doc_id, r.score))
    expected = EXPECTED[mode]
    assert set(got) == set(expected)
    for q, hits in expected.items():
        assert [d for d, _ in got[q]] == [d for d, _ in hits], q
        for (_, s), (_, e) in zip(got[q], hits):
            assert s == pytest.approx(e, abs=1e-6), q


def test_queries_read_untrimmed(spark, tmp_folder):
    path = os.path.join(tmp_folder, "q.txt")
    with open(path, "w") as f:
        f.write("  padded \t\n\nÉté\n")
    rows = [r.query for r in read_queries(spark, path).collect()]
    assert sorted(rows) == sorted(["  padded \t", "", "Été"])
