"""Phrases, near spellings, patterns, judged versions and overlapping intervals against plain Python."""

import os
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from newsrank import jobs
from newsrank.operators.analysis import Analyzer, analyze_documents, analyze_queries
from newsrank.operators.index import positional_postings
from newsrank.operators.intervals import overlapping
from newsrank.operators.phrases import search_phrases
from newsrank.operators.term_lookup import match_patterns, near_terms
from newsrank.sources.tables import Tables
from tests.reference import levenshtein


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def analyzed(spark, odd):
    t = Tables(spark, odd)
    analyzer = Analyzer.from_table(t.stopwords)
    return analyze_documents(t.articles, analyzer).cache(), analyze_queries(t.queries, analyzer)


def found_phrases(docs, queries):
    want = set()
    for q, phrase in queries:
        for doc_id, title, terms in docs:
            starts = [i + 1 for i in range(len(terms) - len(phrase) + 1) if terms[i : i + len(phrase)] == phrase]
            if phrase and starts:
                want.add((q, doc_id, len(starts), starts[0], title))
    return want


def test_phrases_equal_a_scan_of_all_terms(spark, analyzed):
    docs, queries = analyzed
    # Phrases taken from the documents themselves, next to the queries.
    taken = docs.where(F.size("terms") > 5).select(
        F.monotonically_increasing_id().alias("query_id"), F.slice("terms", F.size("terms") - 3, F.lit(3)).alias("terms")
    )
    asked = queries.select("query_id", "terms").unionByName(taken)
    rows = [(r.doc_id, r.title, r.terms) for r in docs.collect()]
    got = [tuple(r) for r in search_phrases(docs, asked).collect()]
    # An id may stand for two phrases here, so rows are compared with their numbers.
    want = Counter(x for r in asked.collect() for x in found_phrases(rows, [(r.query_id, r.terms)]))
    assert Counter(got) == want and len(got) > len(rows) / 2


def test_repeated_terms_overlap_in_phrases(spark):
    docs = spark.createDataFrame(
        [("a", "A", ["x", "x", "x", "y", "x", "x"]), ("b", "B", ["y", "x"]), ("c", None, []), ("d", "D", ["x"] * 400)],
        "doc_id string, title string, terms array<string>",
    )
    phrases = [(1, ["x", "x"]), (2, ["x", "y", "x"]), (3, []), (4, ["z"]), (5, ["y"]), (6, ["x", "z"]), (7, ["x", "x"])]
    queries = spark.createDataFrame(phrases, "query_id long, terms array<string>")
    rows = [tuple(r) for r in docs.select("doc_id", "title", "terms").collect()]
    assert {tuple(r) for r in search_phrases(docs, queries).collect()} == found_phrases(rows, phrases)
    assert search_phrases(docs.where("false"), queries).count() == 0
    held = {(r.doc_id, r.term): r.positions for r in positional_postings(docs).collect()}
    assert held == {(d, t): [i + 1 for i, x in enumerate(ts) if x == t] for d, _, ts in rows for t in set(ts)}


def test_phrase_matches_are_found_where_the_documents_are(spark):
    docs = spark.createDataFrame([("a", "A", ["x", "y"]), ("b", "B", ["y", "x"])], "doc_id string, title string, terms array<string>")
    queries = spark.createDataFrame([(1, ["x", "y"]), (2, ["y"])], "query_id long, terms array<string>")
    found = search_phrases(docs, queries)
    assert {(r.query_id, r.doc_id) for r in found.collect()} == {(1, "a"), (2, "a"), (2, "b")}
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_terms_equal_a_comparison_with_the_whole_lexicon(spark, odd):
    terms, lexicon = jobs._query_vocabulary(spark, odd)
    more = spark.createDataFrame([("ab",), ("",), ("a",), ("ba",), (None,), ("abcdefgh",)], "term string")
    terms = terms.unionByName(more)
    known = {r.term: r.df for r in lexicon.collect()}
    want = {
        (r.term, t, levenshtein(r.term, t), df)
        for r in terms.collect() if r.term is not None
        for t, df in known.items() if abs(len(r.term) - len(t)) <= 2 and levenshtein(r.term, t) <= 2
    }
    got = [tuple(r) for r in near_terms(terms, lexicon).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_patterns_equal_a_scan_of_the_lexicon(spark, odd):
    known = {r.term: r.df for r in jobs._query_vocabulary(spark, odd)[1].collect()} | {"abba": 1, "aba": 2, "ab": 3}
    lexicon = spark.createDataFrame(list(known.items()), "term string, df long")
    patterns = ["ab*ba", "*", "a*", "*a", "th*", "*ing", "zzz*", "s*s"]
    made = {r.pattern for r in jobs.wildcard_terms(spark, odd).select("pattern").distinct().collect()}
    every = spark.createDataFrame([(p,) for p in [*patterns, *made, "a*"]], "pattern string")
    rule = {p: re.compile(".*".join(map(re.escape, p.split("*")))) for p in [*patterns, *made]}
    want = {(p, t, df) for p, r in rule.items() for t, df in known.items() if r.fullmatch(t)}
    got = [tuple(r) for r in match_patterns(every, lexicon).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    start = datetime(2019, 10, 1)
    moment = lambda i: None if i % 11 == 0 else start + timedelta(minutes=(i * 7919) % 50_000)
    lengths = [0, 1, 59, 60, 61, 5_000, 40_000, None]

    def side(salt, n):
        rows = []
        for i in range(n):
            begin, length = moment(i * 13 + salt), lengths[(i + salt) % 8]
            end = None if length is None else (begin or start) + timedelta(minutes=length)
            rows.append((i % 2, i, begin, end))
        return rows

    left, right = side(1, 120), side(5, 90)
    schema = "k int, n int, start timestamp, end timestamp"
    got = overlapping(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["k"])
    low, high = datetime.min, datetime.max
    want = Counter()
    for k, i, a, b in left:
        for m, j, c, d in right:
            begin, end = max(a or low, c or low), min(b or high, d or high)
            if k == m and begin < end and (a or low) < (b or high) and (c or low) < (d or high):
                want[k, i, j, None if begin == low else begin, None if end == high else end] += 1
    assert Counter((r.k, r.left.n, r.right.n, r.start, r.end) for r in got.collect()) == want
