"""Trending terms, snapshot differences and merged vocabulary sketches against plain Python."""

import datetime
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsrank import jobs
from newsrank.functions.text import stopword_list
from newsrank.operators import analysis
from newsrank.operators.profiles import publication_month
from newsrank.operators.sketches import vocabulary_rollup
from newsrank.operators.snapshots import diff_snapshots
from newsrank.operators.trends import trending_terms
from newsrank.sources.feed import ingest_feed
from newsrank.sources.tables import Tables
from tests.reference import terms as analyzed


def expected_trends(reports):
    """reports: {day: {id: set of terms}} with dates as days."""
    rows = {}
    for day, own in reports.items():
        base = [r for d, x in reports.items() if 1 <= (day - d).days <= 28 for r in x.values()]
        held, earlier = (Counter(t for r in x for t in r) for x in (own.values(), base))
        for term, n in held.items():
            rate, base_rate = n / len(own), earlier[term] / len(base) if base else None
            rows[day, term] = (n, rate, earlier[term], base_rate, rate / base_rate if base_rate else None)
    return rows


def found_trends(df):
    return {(r.day, r.term): tuple(r)[2:] for r in df.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_trends_equal_a_count_over_the_feed(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    t = Tables(spark, folder)
    stop = set(stopword_list(t.stopwords))
    messages = ingest_feed(t.article_feed).where("id IS NOT NULL AND title IS NOT NULL").select(
        "id", "title", analysis.paragraphs_column().alias("paragraphs"), F.unix_seconds("event_time").alias("at")
    )
    reports = {}
    for m in messages.collect():
        day = datetime.date(1970, 1, 1) + datetime.timedelta(m.at // 86400)
        text = " ".join([*(p for p in m.paragraphs if p is not None), m.title])
        reports.setdefault(day, {}).setdefault(m.id, set()).update(analyzed(text, stop))
    assert found_trends(jobs.trending_terms(spark, folder)) == expected_trends(reports)


def test_trends_count_calendar_days_and_reports_without_terms(spark):
    rows = [(0, "a", ["x", "x", "y"]), (0, "a", ["z"]), (0, "b", []), (28, "a", ["x"]), (29, "c", ["x"]), (90, "a", ["x"])]
    reports = {}
    for day, i, terms in rows:
        reports.setdefault(datetime.date(1970, 1, 1) + datetime.timedelta(day), {}).setdefault(i, set()).update(terms)
    schema = "day int, id string, terms array<string>"
    got = found_trends(trending_terms(spark.createDataFrame(rows, schema)))
    assert got == expected_trends(reports)
    assert got[datetime.date(1970, 1, 29), "x"] == (1, 1.0, 1, 0.5, 2.0)
    assert got[datetime.date(1970, 4, 1), "x"] == (1, 1.0, 0, None, None)
    assert trending_terms(spark.createDataFrame([], schema)).count() == 0


def test_differences_tell_kinds_of_nothing_apart(spark):
    schema = "id string, a string, blocks array<struct<x:string,y:string>>"
    old = [("same", " A", [("1", None)]), ("null", None, None), ("block", "a", [None]), ("gone", "a", []), (None, "a", [])]
    new = [("same", " A", [("1", None)]), ("null", "", []), ("block", "a", [(None, None)]), ("new", "a", []), (None, "b", [])]
    x, y = (spark.createDataFrame(rows, schema) for rows in (old, new))
    found = lambda a, b, **kw: {r.id: (r.change, r.changed_columns) for r in diff_snapshots(a, b, **kw).collect()}
    both = {"null": ("changed", ["a", "blocks"]), "block": ("changed", ["blocks"]), None: ("changed", ["a"])}
    assert found(x, y) == found(x, y, branches=1) == both | {"gone": ("removed", []), "new": ("added", [])}
    assert found(y, x) == both | {"gone": ("added", []), "new": ("removed", [])}
    assert found(x, x) == found(x.limit(0), x.limit(0)) == {}


def test_vocabulary_of_every_level_is_close_to_exact(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, folder)
    docs = analysis.analyze_corpus(t.articles, analysis.Analyzer.from_table(t.stopwords), extra=("published_date", "type", "source"))
    exact = {}
    for r in docs.select("source", "type", publication_month().alias("month"), "terms").collect():
        for level in range(4):
            key = (level, *(r[i] if i < level else None for i in range(3)))
            n, terms = exact.setdefault(key, [0, set()])
            exact[key][0] = n + 1
            terms.update(r.terms)
    got = {tuple(r)[:4]: (r.n_docs, r.approx_terms) for r in jobs.vocabulary_rollup(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for key, (n, terms) in exact.items():
        assert got[key][0] == n and abs(got[key][1] - len(terms)) <= max(1, 0.02 * len(terms))


def test_vocabulary_of_documents_without_terms_is_empty(spark):
    schema = "source string, type string, published_date long, terms array<string>"
    rows = [(None, "blog", 0, []), (None, "blog", None, []), ("s", None, 86_400_000, ["a", "b", "a"])]
    got = {tuple(r)[:3]: tuple(r)[4:] for r in vocabulary_rollup(spark.createDataFrame(rows, schema)).collect()}
    assert got[3, None, "blog"] == got[2, None, "blog"] == got[1, None, None] == (2, 0)
    assert got[0, None, None] == (3, 2)
    assert vocabulary_rollup(spark.createDataFrame([], schema)).count() == 0
