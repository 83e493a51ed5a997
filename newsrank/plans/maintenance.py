"""Keeping a stored index and stored results current.

``refresh_index`` updates a stored index after the feed is merged without rebuilding
it: only documents the feed touched are analyzed again, postings of untouched
documents are kept, and the lexicon and statistics are corrected by deltas.  The
result equals a rebuild on the merged corpus.

``nightly_refresh`` runs the daily cycle as resumable steps, each of which writes its
table to a new attempt folder and is skipped when a later run finds a committed one.

``answer_new_queries`` adds rankings for queries whose text has no stored answer
and copies stored hits to new ids of known texts.

``store_corpus_by_month`` keeps the corpus as a table partitioned by publication month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.operators.analysis import DEFAULT_PARAGRAPHS, Analyzer, analyze_corpus, dedupe_articles
from newsrank.operators.index import corpus_stats, ordered_by_term, term_frequencies
from newsrank.operators.profiles import publication_month
from newsrank.operators.versions import feed_changes, upsert_feed_into_articles
from newsrank.plans.reports import render_reports, write_reports
from newsrank.plans.search import SearchIndex, build_index, search
from newsrank.session import complete_attempts, first_complete_attempt, materialize, new_attempt
from newsrank.sources.feed import dedupe_feed, quarantine_feed


def store_index(idx: SearchIndex, path: str) -> SearchIndex:
    """Write docs, postings, lexicon and stats under ``path`` and read them back."""
    ordered_by_term(idx.postings).write.parquet(f"{path}/postings")
    for name in ("docs", "lexicon", "stats"):
        getattr(idx, name).write.parquet(f"{path}/{name}")
    return load_index(idx.docs.sparkSession, path)


def load_index(spark: SparkSession, path: str) -> SearchIndex:
    """An index stored by :func:`store_index`; articles are never read."""
    tables = [spark.read.parquet(f"{path}/{name}") for name in ("docs", "postings", "lexicon", "stats")]
    return SearchIndex(*tables, by_term=True)


def touched_ids(articles: DataFrame, feed: DataFrame) -> DataFrame:
    """Ids whose indexed document may change when the feed is merged.

    These are the ids the feed upserts or takes down, plus ids stored more than once
    (their merged row follows the corpus-wide latest version, titled or not).
    """
    from_feed = feed_changes(feed).select("id")
    repeated = articles.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    return from_feed.unionByName(repeated).distinct()


def refresh_index(
    stored: SearchIndex,
    articles: DataFrame,
    feed: DataFrame,
    analyzer: Analyzer,
    path: str,
    paragraphs: int | None = DEFAULT_PARAGRAPHS,
) -> SearchIndex:
    """Write the refreshed index under ``path`` and record the applied feed offsets."""
    touched = materialize(touched_ids(articles, feed).withColumnRenamed("id", "doc_id"), "touched-ids")
    merged = upsert_feed_into_articles(articles.join(touched.withColumnRenamed("doc_id", "id"), "id", "left_semi"), feed)
    merged = merged.join(touched.withColumnRenamed("doc_id", "id"), "id", "left_semi")
    fresh_docs = materialize(analyze_corpus(merged, analyzer, paragraphs), "changed-documents")
    fresh_postings = term_frequencies(fresh_docs)

    kept_docs = stored.docs.join(touched, "doc_id", "left_anti")
    old_postings = stored.postings.join(touched, "doc_id", "left_semi")
    docs = kept_docs.unionByName(fresh_docs.select("doc_id", "title", "doc_length"))
    postings = stored.postings.join(touched, "doc_id", "left_anti").unionByName(fresh_postings)

    delta = old_postings.select("term", (-F.col("tf")).alias("dcf"), F.lit(-1).alias("ddf")).unionByName(
        fresh_postings.select("term", F.col("tf").alias("dcf"), F.lit(1).alias("ddf"))
    )
    lex = stored.lexicon.select("term", F.col("cf").alias("dcf"), F.col("df").alias("ddf")).unionByName(delta)
    lexicon = lex.groupBy("term").agg(
        F.sum("dcf").cast("long").alias("cf"), F.sum("ddf").cast("long").alias("df")
    ).where(F.col("cf") > 0)

    refreshed = store_index(SearchIndex(docs, postings, lexicon, corpus_stats(docs)), path)
    dedupe_feed(feed).select("feed_offset").write.parquet(f"{path}/applied_offsets")
    return refreshed


def nightly_refresh(
    articles: DataFrame,
    feed: DataFrame,
    queries: DataFrame,
    stopwords: DataFrame,
    work: str,
) -> DataFrame:
    """Merge the feed, refresh the index, answer every query and write the reports.

    Every step writes its table to a new attempt folder under ``work/<step>``; a step
    with a committed attempt is not run again, so a stopped run resumes from the last
    finished step and a rerun returns the same tables.  An attempt that a stop left
    unfinished is ignored, not removed.
    """
    spark = articles.sparkSession
    analyzer = Analyzer.from_table(stopwords)

    def step(name: str, make, marker: str = "") -> str:
        root = f"{work.rstrip('/')}/{name}"
        done = first_complete_attempt(spark, root, marker)
        if done is not None:
            return done
        path = new_attempt(root)
        make(path)
        return path

    corpus_path = step("corpus", lambda p: upsert_feed_into_articles(articles, feed).write.parquet(p))
    step("quarantine", lambda p: quarantine_feed(feed).write.parquet(p))
    # The statistics table is written last, so its marker stands for the whole index.
    index_path = step("index", lambda p: build_index(spark.read.parquet(corpus_path), analyzer, path=p), "stats")
    idx = load_index(spark, index_path)
    results_path = step("results", lambda p: search(idx, queries, analyzer).write.parquet(p))
    results = spark.read.parquet(results_path)
    step("reports", lambda p: write_reports(render_reports(results), p))
    return results


def stored_results(spark: SparkSession, store: str) -> DataFrame | None:
    """Every ranking stored by finished runs of :func:`answer_new_queries`; ``None`` before the first."""
    return _finished_runs(spark, store, "results")


def _finished_runs(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    # A run's list of answered queries is written last and so marks the run as finished.
    runs = [path.rsplit("/", 1)[0] for path in complete_attempts(spark, f"{store.rstrip('/')}/attempt=*/answered")]
    return spark.read.parquet(*[f"{run}/{table}" for run in runs]) if runs else None


def answer_new_queries(
    index: SearchIndex, queries: DataFrame, analyzer: Analyzer, store: str
) -> DataFrame:
    """Add rankings for unanswered query ids to the results stored under ``store``.

    Returns the rows searched in this run: ids whose text no stored id has.  Ids with a
    known text get a copy of the stored hits; ids already stored are left alone, so a
    rerun adds nothing.  Each run writes its own folder, which counts only once all of it is
    written, so a run that was stopped leaves nothing behind that a reader would see.
    """
    spark = queries.sparkSession
    stored, answered = stored_results(spark, store), _finished_runs(spark, store, "answered")
    pending = fresh_queries = queries.select("query_id", "query")
    if answered is not None:
        pending = pending.join(answered.select("query_id"), "query_id", "left_anti")
        fresh_queries = pending.join(answered.select("query").distinct(), "query", "left_anti")

    run = new_attempt(store)
    search(index, fresh_queries, analyzer).write.parquet(f"{run}/searched")
    fresh = spark.read.parquet(f"{run}/searched")
    results = fresh
    if stored is not None:
        known = stored.select("query", "rank", "doc_id", "score", "title").dropDuplicates(["query", "rank"])
        results = fresh.unionByName(pending.join(known, "query").select(*fresh.columns))
    results.write.parquet(f"{run}/results")
    pending.write.parquet(f"{run}/answered")
    return fresh


def store_corpus_by_month(articles: DataFrame, path: str) -> DataFrame:
    """Store one row per article id, partitioned by publication month, and return the stored table.

    Each run writes a whole new version under ``path``; :func:`corpus_by_month` reads the
    latest finished one, so a rerun replaces the table and a stopped run leaves the old one.
    """
    by_month = dedupe_articles(articles).withColumn("month", publication_month())
    # Rebalancing gathers each month in few files and still splits a month that is too large for one.
    by_month.hint("rebalance", "month").write.partitionBy("month").parquet(new_attempt(path))
    return corpus_by_month(articles.sparkSession, path)


def corpus_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The latest finished version of the table that :func:`store_corpus_by_month` keeps."""
    stored = spark.read.parquet(complete_attempts(spark, f"{path.rstrip('/')}/attempt=*")[-1])
    return stored.withColumn("month", F.col("month").cast("date"))
