"""Whole articles with hits, article files, strict payloads, long queries, background and clean-up."""

import math
import os

import pytest
from pyspark.sql import functions as F

from newsrank import jobs
from newsrank.operators.duplicates import near_duplicate_clusters
from newsrank.plans.reports import read_reports, render_reports, write_reports
from newsrank.schemas import ARTICLE
from newsrank.sources.articles import read_articles
from newsrank.sources.feed import classify_feed
from newsrank.sources.tables import Tables


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_articles_survive_json_lines(spark, odd, tmp_folder):
    articles = Tables(spark, odd).articles.select(*ARTICLE.fieldNames())
    block = (None,) * 13
    # Made-up rows: line breaks inside values, and null, empty and all-null contents.
    extra = spark.createDataFrame(
        [("a\n1", "", " T\r\n é ", None, 0, [], None, ""), ("b", None, None, None, None, [None, block], "x", None)], ARTICLE
    )
    written = articles.unionByName(extra)
    written.write.json(os.path.join(tmp_folder, "lines"))
    got = read_articles(spark, os.path.join(tmp_folder, "lines"))
    assert got.exceptAll(written).count() == 0 and written.exceptAll(got).count() == 0


# Made-up payloads, some of them broken on purpose.
PAYLOADS = {
    '{"id": "a", "title": "t", "contents": [{"content": "c"}, null]}': "upsert",
    '{"id": "a", "title": null, "other": {"title": 5}}': "upsert",
    '{"id": "a", "title": "says \\"title\\": 5"}': "upsert",
    '{"id": "a", "contents": []}': "upsert",
    '{"id": "a", "title": 5}': "invalid",
    '{"id": "a", "title": {"x": "y"}}': "invalid",
    '{"id": "a", "titl\\u0065": 5}': "invalid",
    '{"id": "a", "contents": [{"content": "c"}, {"content": true}]}': "invalid",
    '{"id": "a"} {"id": "b"}': "invalid",
    '{"id": "a"} and more }': "invalid",
    "{'id': 'a'}": "invalid",
    "": "invalid",
    ' \t{"id": "a"} ': "upsert",
    '{"id": "a"}],[{"id": "b"}': "invalid",
    '{"id": "a"}] {"id": "b"}': "invalid",
    '{"id": "a"}, "b": {"id": "b"}': "invalid",
    '{"id": "a"}}': "invalid",
    '[{"id": "a"}]': "invalid",
    '[{"id": "a"}, {"id": "b"}]': "invalid",
    '{"id": "a", "published_date": "5"}': "invalid",
    "null": "invalid",
    "5": "invalid",
}


def test_only_well_typed_payloads_are_articles(spark):
    df = spark.createDataFrame([(p,) for p in PAYLOADS], "payload string").repartition(2)
    assert {r.payload: r.kind for r in classify_feed(df).collect()} == PAYLOADS


def test_lines_that_are_not_one_article_fail_the_job(spark, tmp_folder):
    lines = spark.createDataFrame([(p,) for p in PAYLOADS], "value string")
    lines.write.text(os.path.join(tmp_folder, "all"))
    good = sum(kind == "upsert" for kind in PAYLOADS.values())
    assert read_articles(spark, os.path.join(tmp_folder, "all"), "DROPMALFORMED").count() == good
    assert read_articles(spark, os.path.join(tmp_folder, "all"), "PERMISSIVE").where("id is not null").count() == good
    for i, line in enumerate(p for p, kind in PAYLOADS.items() if kind == "invalid"):
        path = os.path.join(tmp_folder, str(i))
        spark.createDataFrame([('{"id": "a"}',), (line,)], "value string").coalesce(1).write.text(path)
        with pytest.raises(Exception, match="not one JSON article"):
            read_articles(spark, path).count()


def test_reports_of_long_and_odd_queries(spark, tmp_folder):
    queries = ["word " * 400, "a b", "a_b", "two\n  1:lines", "é/=%"]
    hits = [(i, q, r, f"d{r}", 0.5 / r, "a\n  1:title\n") for i, q in enumerate(queries) for r in (1, 2)]
    results = spark.createDataFrame(hits, "query_id long, query string, rank int, doc_id string, score double, title string")
    path = os.path.join(tmp_folder, "reports")
    write_reports(render_reports(results), path)
    cols = ["report_key", "query", "report"]
    want = sorted(tuple(r) for r in render_reports(results).select(*cols).collect())
    assert len(want) == 5
    assert sorted(tuple(r) for r in read_reports(spark, path).select(*cols).collect()) == want


def test_hits_carry_the_ranked_article(spark, odd):
    hits = {(r.query_id, r.rank): r for r in jobs.search(spark, odd).collect()}
    got = jobs.attach_articles(spark, odd).collect()
    assert len(got) == len(hits)
    stored = {}
    for r in Tables(spark, odd).articles.where("title is not null").collect():
        stored.setdefault(r.id, []).append(r)
    for r in got:
        hit = hits[r.query_id, r.rank]
        assert (r.doc_id, r.score, r.title) == (hit.doc_id, hit.score, hit.title)
        contents = None if r.contents is None else [None if b is None else tuple(b) for b in r.contents]
        same = [a for a in stored[r.doc_id] if (a.title, a.author, a.article_url, a.published_date) == (r.title, r.author, r.article_url, r.published_date)]
        assert contents in [None if a.contents is None else [None if b is None else tuple(b) for b in a.contents] for a in same]


def test_near_duplicates_keep_the_earliest(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = {r.doc_id: r.terms for r in jobs.analyze_documents(spark, folder).collect()}
    got = {r.doc_id: r.representative_id for r in jobs.remove_near_duplicates(spark, folder).collect()}
    assert set(got) == set(docs)
    sets = {d: {tuple(t[i:i + 5]) for i in range(len(t) - 4)} for d, t in docs.items()}
    ids = sorted(d for d in sets if sets[d])
    near = [(a, b) for i, a in enumerate(ids) for b in ids[:i] if len(sets[a] & sets[b]) >= 0.9 * len(sets[a] | sets[b])]
    assert sum(got[a] == got[b] for a, b in near) >= 0.95 * len(near)
    assert all(got[r] == r for r in got.values())


def test_clusters_of_small_rows(spark):
    text = "a b c d e f g h i j k l m n o p q r s t u v w x y z".split()
    rows = [("1", text, None), ("2", text, 7), ("3", [*text, "end"], 5), ("4", ["a"], 1), ("5", [], None), ("6", text[::-1], 0)]
    docs = spark.createDataFrame(rows, "doc_id string, terms array<string>, published_date long")
    got = {r.doc_id: r.representative_id for r in near_duplicate_clusters(docs, docs.drop("terms")).collect()}
    assert got == {"1": "3", "2": "3", "3": "3", "4": "4", "5": "5", "6": "6"}
    assert near_duplicate_clusters(docs.where(F.lit(False)), docs.drop("terms").where(F.lit(False))).count() == 0


def test_near_copies_meet_behind_longer_articles_that_quote_them(spark):
    rows = []
    for i in range(12):
        quoted = [f"q{i}x{k}" for k in range(104)]
        rows += [(f"a{i}x{n}", quoted + [f"o{i}x{n}x{k}" for k in range(115)]) for n in range(300)]
        rows += [(f"y{i}", [*quoted, "one", "end"]), (f"z{i}", [*quoted, "other", "end"])]
    docs = spark.createDataFrame(rows, "doc_id string, terms array<string>").withColumn("published_date", F.lit(1))
    got = {r.doc_id: r.representative_id for r in near_duplicate_clusters(docs, docs.drop("terms")).collect()}
    assert [i for i in range(12) if got[f"y{i}"] != got[f"z{i}"]] == []
    assert all(got[d] == d for d, _ in rows if d[0] == "a")
