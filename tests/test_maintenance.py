import glob
import os

from pyspark.sql import functions as F

from newsrank.operators.analysis import Analyzer
from newsrank.operators.index import in_term_ranges
from newsrank.plans import maintenance
from newsrank.plans.search import build_index, search
from newsrank.sources.tables import Tables


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_new_queries_append_exactly_search(spark, data_dir, tmp_folder):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    analyzer = Analyzer.from_table(t.stopwords)
    idx = build_index(t.articles, analyzer)
    store = os.path.join(tmp_folder, "store")
    queries = t.queries
    maintenance.answer_new_queries(idx, queries.where(F.col("query_id") % 2 == 0), analyzer, store)
    returned = maintenance.answer_new_queries(idx, queries, analyzer, store)
    cols = ["query_id", "rank", "doc_id", "score", "title"]
    full = search(idx, queries, analyzer)
    stored = maintenance.stored_results(spark, store)
    assert rows(stored, cols) == rows(full, cols)
    even_texts = {r.query for r in queries.where(F.col("query_id") % 2 == 0).collect()}
    expected_ids = {r.query_id for r in queries.collect() if r.query_id % 2 == 1 and r.query not in even_texts}
    assert {r.query_id for r in returned.collect()} <= expected_ids
    assert rows(returned, cols) == rows(full.where(F.col("query_id").isin(list(expected_ids) or [-1])), cols)
    again = maintenance.answer_new_queries(idx, queries, analyzer, store)
    assert again.count() == 0
    assert rows(maintenance.stored_results(spark, store), cols) == rows(full, cols)


def test_new_queries_ignore_a_run_that_was_stopped(spark, data_dir, tmp_folder):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    analyzer = Analyzer.from_table(t.stopwords)
    idx = build_index(t.articles, analyzer)
    store = os.path.join(tmp_folder, "store")
    full = search(idx, t.queries, analyzer)
    # A stopped run: its results are written, its list of answered queries is not.
    full.write.parquet(os.path.join(store, "attempt=a0", "results"))
    assert maintenance.stored_results(spark, store) is None
    maintenance.answer_new_queries(idx, t.queries, analyzer, store)
    cols = ["query_id", "rank", "doc_id", "score", "title"]
    assert rows(maintenance.stored_results(spark, store), cols) == rows(full, cols)


def test_month_partitions_are_replaced(spark, data_dir, tmp_folder):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    table = os.path.join(tmp_folder, "by_month")
    maintenance.store_corpus_by_month(t.articles, table)
    some = t.articles.where(F.col("published_date").isNotNull())
    again = maintenance.store_corpus_by_month(some, table)
    assert rows(again, ["id"]) == rows(some.select("id").distinct(), ["id"])
    assert rows(maintenance.corpus_by_month(spark, table), ["id"]) == rows(again, ["id"])


def test_stored_search_reads_the_ranges_of_its_terms(spark, data_dir, tmp_folder):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    analyzer = Analyzer.from_table(t.stopwords)
    build_index(t.articles, analyzer, path=tmp_folder + "/index")
    stored = maintenance.load_index(spark, tmp_folder + "/index")
    terms = [r.term for r in stored.lexicon.select("term").orderBy("term").collect()]
    # Files of stored postings hold ranges of terms that meet at their ends at most.
    bounds = stored.postings.groupBy(F.input_file_name()).agg(F.min("term").alias("a"), F.max("term").alias("b")).collect()
    ordered = sorted((r.a, r.b) for r in bounds)
    assert all(one[1] <= two[0] for one, two in zip(ordered, ordered[1:]))
    few = spark.createDataFrame([(terms[3],), (terms[-5],)], "term string")
    found = stored.postings.where(in_term_ranges(few))
    assert "GreaterThanOrEqual(term" in found._jdf.queryExecution().executedPlan().toString()
    assert {r.term for r in found.select("term").distinct().collect()} == {terms[3], terms[-5]}
    every = stored.lexicon.select("term")
    assert stored.postings.where(in_term_ranges(every)).count() == stored.postings.count()
    assert stored.postings.where(in_term_ranges(every.where("false"))).count() == 0
