"""Runnable jobs over a folder of tables, one function per job.

Each job takes a Spark session and the folder holding ``articles.parquet``,
``article_feed.parquet``, ``queries.parquet``, ``judgments.parquet`` and
``stopwords.parquet``, and returns its result as a DataFrame.  Jobs that store
tables write them to fresh folders under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsrank.functions.dph import dph_term_score, mean_length
from newsrank.operators import (
    analysis, block_scores, duplicates, evaluation, index, learning, phrases, profiles, ranking, scoring, sketches, snapshots,
    takedown_copies, term_lookup, trends, versions,
)
from newsrank.operators.analysis import Analyzer
from newsrank.operators.sequences import max_before
from newsrank.plans import background, impact_search, maintenance, tuning
from newsrank.plans import search as plan
from newsrank.plans.maintenance import load_index
from newsrank.plans.reports import read_reports, render_reports, write_reports
from newsrank.schemas import ARTICLE_COLUMNS, with_block_values
from newsrank.session import materialize, scratch_path
from newsrank.sources import feed as feedsrc
from newsrank.streaming import bursts
from newsrank.streaming import feed as streams
from newsrank.sources.tables import Tables


def _setup(spark: SparkSession, folder: str) -> tuple[Tables, Analyzer]:
    t = Tables(spark, folder)
    return t, Analyzer.from_table(t.stopwords)


def _index(spark: SparkSession, folder: str, paragraphs: int | None = analysis.DEFAULT_PARAGRAPHS):
    t, analyzer = _setup(spark, folder)
    return t, analyzer, plan.build_index(t.articles, analyzer, paragraphs)


# --- analysis ------------------------------------------------------------------------


def select_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Every article row with the text of its first five paragraph blocks."""
    return analysis.select_paragraphs(Tables(spark, folder).articles)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Each query's tokens under the analyzer's token rules."""
    q = Tables(spark, folder).queries
    return q.select("query_id", analysis.Analyzer().tokens("query").alias("tokens"))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Each query's tokens without stopwords, in order with repeats."""
    t, analyzer = _setup(spark, folder)
    return t.queries.select("query_id", analyzer.unstemmed("query").alias("tokens"))


def stem_terms(spark: SparkSession, folder: str) -> DataFrame:
    """token, stem for the corpus vocabulary."""
    t, analyzer = _setup(spark, folder)
    return analysis.vocabulary(t.articles, analyzer)


def analyze_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, title, terms, doc_length per corpus document."""
    t, analyzer = _setup(spark, folder)
    return analysis.analyze_documents(t.articles, analyzer)


def analyze_queries(spark: SparkSession, folder: str) -> DataFrame:
    """query_id, query, terms, term_counts per query."""
    t, analyzer = _setup(spark, folder)
    return analysis.analyze_queries(t.queries, analyzer)


# --- index ---------------------------------------------------------------------------


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """The postings: doc_id, term, tf, doc_length."""
    return _index(spark, folder)[2].postings


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """n_docs, total_terms and both mean lengths of the corpus."""
    return index.corpus_stats(analyze_documents(spark, folder))


def collection_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """term, cf over the corpus."""
    return _index(spark, folder)[2].lexicon.select("term", "cf")


def document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """term, df, cf over the corpus."""
    return _index(spark, folder)[2].lexicon.select("term", "df", "cf")


def top_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent stems with their share of all terms."""
    idx = _index(spark, folder)[2]
    stats = idx.corpus_stats()
    total = float(stats.total_terms) if stats and stats.total_terms else None
    w = Window.orderBy(F.col("cf").desc(), F.col("term").asc())
    top = idx.lexicon.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    share = F.col("cf") / F.lit(total) if total else F.lit(None).cast("double")
    return top.select("rank", "term", "cf", share.alias("share"))


def doc_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Analyzed document lengths in buckets of 50 terms."""
    return profiles.doc_length_histogram(analyze_documents(spark, folder))


def build_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index, store its four tables and return the stored postings."""
    t, analyzer = _setup(spark, folder)
    return plan.build_index(t.articles, analyzer, path=scratch_path(spark, "index")).postings


# --- matching and scoring --------------------------------------------------------------


def _hits(spark: SparkSession, folder: str, arithmetic: str = "truncated"):
    t, analyzer, idx = _index(spark, folder)
    stats = idx.corpus_stats()
    aq = analysis.analyze_queries(t.queries, analyzer)
    return t, analyzer, idx, stats, aq


def match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every (query term position, document holding the term) pair."""
    t, analyzer, idx, stats, aq = _hits(spark, folder)
    return scoring.match_candidates(idx.postings, scoring.query_terms(aq))


def score_terms(spark: SparkSession, folder: str) -> DataFrame:
    """DPH term scores of every match, truncated arithmetic."""
    t, analyzer, idx, stats, aq = _hits(spark, folder)
    if stats is None:
        nothing = "query_id bigint, pos int, doc_id string, term string, tf bigint, cf bigint, doc_length bigint, term_score double"
        return spark.createDataFrame([], nothing)
    scored = scoring.score_query_terms(idx.postings, idx.lexicon, scoring.query_terms(aq), stats)
    return scored.select("query_id", "pos", "doc_id", "term", "tf", "cf", "doc_length", "term_score")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """query_id, doc_id, score per candidate."""
    t, analyzer, idx, stats, aq = _hits(spark, folder)
    if stats is None:
        return spark.createDataFrame([], "query_id bigint, doc_id string, score double")
    return plan.score_queries(idx, aq, stats)


def rank_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate of every query, numbered best first."""
    return ranking.rank_results(score_documents(spark, folder))


def title_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Title distances between each pair of a query's ten best hits."""
    t, analyzer, idx, stats, aq = _hits(spark, folder)
    if stats is None:
        return spark.createDataFrame([], "query_id bigint, doc_a string, doc_b string, distance double, is_near_duplicate boolean")
    best = plan.best_of_queries(idx, aq, stats, ranking.DEFAULT_K)
    ranked = materialize(ranking.rank_results(best, k=ranking.DEFAULT_K), "best-hits")
    return ranking.title_distances(ranked, idx.docs)


# --- search -----------------------------------------------------------------------------


def search(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten diverse DPH-ranked hits per query, truncated arithmetic."""
    t, analyzer, idx = _index(spark, folder)
    return plan.search(idx, t.queries, analyzer)


def search_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The search job with exact (real-valued) DPH arithmetic."""
    t, analyzer, idx = _index(spark, folder)
    return plan.search(idx, t.queries, analyzer, arithmetic="exact")


def search_bm25(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten diverse hits per query by BM25, from the posting blocks that can matter."""
    t, analyzer, idx = _index(spark, folder)
    return impact_search.search_bm25(impact_search.build_impact_index(idx), t.queries, analyzer)


def search_block_reads(spark: SparkSession, folder: str) -> DataFrame:
    """How many of its terms' posting blocks each query has to read for its best BM25 hits."""
    t, analyzer, idx = _index(spark, folder)
    return impact_search.block_reads(impact_search.build_impact_index(idx), t.queries, analyzer)


def diversify(spark: SparkSession, folder: str) -> DataFrame:
    """query_id, rank, doc_id, score, title of each query's greedy top ten."""
    return search(spark, folder).select("query_id", "rank", "doc_id", "score", "title")


def collect_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per query holding its final hits in rank order."""
    return ranking.collect_rankings(search(spark, folder))


def attach_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Every final hit with the whole article that was ranked.

    Only the articles among the hits are de-duplicated, so the bodies of all others are
    read past but never shuffled.
    """
    hits = materialize(search(spark, folder).select("query_id", "rank", "doc_id", "score"), "hits")
    wanted = hits.select(F.col("doc_id").alias("id")).distinct()
    found = analysis.filter_titled(Tables(spark, folder).articles).join(wanted, "id", "left_semi")
    ranked = with_block_values(analysis.latest_per_id(found)).withColumnRenamed("id", "doc_id")
    return hits.join(ranked, "doc_id").select("query_id", "rank", "doc_id", "score", *ARTICLE_COLUMNS[1:])


def search_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write one text report per distinct query text and return the reports as stored."""
    path = scratch_path(spark, "reports")
    write_reports(render_reports(search(spark, folder)), path)
    return read_reports(spark, path)


def write_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ranking reports, read back after the write."""
    return search_reports(spark, folder)


def search_stored_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the index, then answer the queries from the stored tables only."""
    t, analyzer = _setup(spark, folder)
    path = scratch_path(spark, "index")
    plan.build_index(t.articles, analyzer, path=path)
    stored = load_index(spark, path)
    return plan.search(stored, t.queries, analyzer)


def score_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Each final hit's score split into one contribution per query term position."""
    t, analyzer, idx = _index(spark, folder)
    stats = idx.corpus_stats()
    hits = plan.search(idx, t.queries, analyzer)
    aq = analysis.analyze_queries(t.queries, analyzer)
    terms = aq.select(
        "query_id", F.size("terms").alias("query_length"), F.posexplode("terms").alias("pos", "term")
    )
    rows = materialize(hits.select("query_id", "rank", "doc_id").join(terms, "query_id"), "hit-terms")
    # The few wanted postings are looked up first, so the postings are never the kept side of an outer join.
    wanted = rows.select("doc_id", "term").distinct()
    found = idx.postings.select("doc_id", "term", "tf", "doc_length").join(wanted, ["doc_id", "term"])
    rows = rows.join(found, ["doc_id", "term"], "left")
    rows = rows.join(idx.lexicon.select("term", "cf"), "term", "left")
    tf = F.coalesce(F.col("tf"), F.lit(0)).cast("long")
    cf = F.coalesce(F.col("cf"), F.lit(0)).cast("long")
    n = stats.n_docs if stats else 0
    avgdl = mean_length(n, stats.total_terms, "truncated") if stats else 0.0
    score = dph_term_score(tf, cf, F.coalesce(F.col("doc_length"), F.lit(0)), F.lit(n), F.lit(avgdl))
    return rows.select(
        "query_id", "rank", "doc_id", F.col("pos").cast("int").alias("pos"), "term",
        tf.alias("tf"), cf.alias("cf"), score.alias("term_score"),
        (score / F.col("query_length")).alias("contribution"),
    )


# --- query diagnostics ------------------------------------------------------------------


def query_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """How common each query term is in the corpus."""
    t, analyzer, idx, stats, aq = _hits(spark, folder)
    n = stats.n_docs if stats else 0
    terms = scoring.query_terms(aq).join(idx.lexicon, "term", "left")
    cf = F.coalesce(F.col("cf"), F.lit(0)).cast("long")
    return terms.select(
        "query_id", F.col("pos").cast("int").alias("pos"), "term", cf.alias("cf"),
        F.coalesce(F.col("df"), F.lit(0)).cast("long").alias("df"),
        (cf > 0).alias("in_corpus"), (cf > F.lit(n)).alias("exceeds_n"),
    )


def candidate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Terms, candidates and kept hits of every query, zero when none."""
    t, analyzer, idx, stats, aq = _hits(spark, folder)
    if stats is None:
        n_cand = spark.createDataFrame([], "query_id bigint, n_candidates bigint")
    else:
        n_cand = block_scores.count_candidates(idx.postings, idx.lexicon, aq, stats)
    kept = plan.search(idx, t.queries, analyzer).groupBy("query_id").agg(F.count(F.lit(1)).alias("n_kept"))
    return aq.select("query_id", "query", F.size("terms").cast("int").alias("n_terms")).join(
        n_cand, "query_id", "left"
    ).join(kept, "query_id", "left").select(
        "query_id", "query", "n_terms",
        F.coalesce(F.col("n_candidates"), F.lit(0)).cast("long").alias("n_candidates"),
        F.coalesce(F.col("n_kept"), F.lit(0)).cast("int").alias("n_kept"),
    )


def query_log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct query text: ids, tokens, terms and terms the corpus lacks."""
    t, analyzer, idx = _index(spark, folder)
    texts = t.queries.groupBy("query").agg(F.count(F.lit(1)).alias("n_ids"))
    analyzed = texts.select(
        "query", "n_ids", F.size(analyzer.tokens("query")).cast("int").alias("n_tokens"),
        analyzer.terms("query").alias("terms"),
    )
    exploded = analyzed.select("query", F.explode("terms").alias("term"))
    unknown = exploded.join(idx.lexicon.select("term"), "term", "left_anti").groupBy("query").agg(
        F.count(F.lit(1)).alias("n_unknown")
    )
    return analyzed.join(unknown, "query", "left").select(
        "query", "n_ids", "n_tokens", F.size("terms").cast("int").alias("n_terms"),
        F.coalesce(F.col("n_unknown"), F.lit(0)).cast("int").alias("n_unknown"),
        (F.size("terms") == 0).alias("is_empty"),
    )


def search_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a query's terms side by side."""
    t, analyzer = _setup(spark, folder)
    docs = materialize(analysis.analyze_documents(t.articles, analyzer), "analyzed")
    return phrases.search_phrases(docs, analysis.analyze_queries(t.queries, analyzer))


def _query_vocabulary(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The queries' distinct terms and the corpus lexicon."""
    t, analyzer, idx = _index(spark, folder)
    terms = analysis.analyze_queries(t.queries, analyzer).select(F.explode("terms").alias("term")).distinct()
    return terms, idx.lexicon.select("term", "df")


def fuzzy_query_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus terms that at most two edits separate from a query term."""
    return term_lookup.near_terms(*_query_vocabulary(spark, folder))


def wildcard_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus terms that match wildcard patterns made from the queries' terms."""
    terms, lexicon = _query_vocabulary(spark, folder)
    return term_lookup.match_patterns(term_lookup.query_patterns(terms), lexicon)


# --- corpus profiles --------------------------------------------------------------------


def dedupe_articles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per article id: its latest version."""
    return with_block_values(analysis.dedupe_articles(Tables(spark, folder).articles).select(*ARTICLE_COLUMNS))


def validate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Every broken rule of every article row, stored as a validation table."""
    findings = profiles.validate_articles(Tables(spark, folder).articles)
    path = scratch_path(spark, "validation")
    findings.write.parquet(path)
    return spark.read.parquet(path)


def content_block_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Content blocks by kind."""
    return profiles.content_block_profile(Tables(spark, folder).articles)


def articles_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated articles by publication month and type."""
    return profiles.articles_per_month(analysis.dedupe_articles(Tables(spark, folder).articles))


def articles_per_author(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated articles per individual author."""
    # These columns decide which row of an id is its latest before any other column does.
    credited = Tables(spark, folder).articles.select("id", "article_url", "title", "author", "published_date")
    return profiles.articles_per_author(analysis.dedupe_articles(credited))


def partition_corpus_by_month(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Store the deduplicated corpus partitioned by month and report each partition.

    ``table`` is the folder of a table to replace; without it the run stores a new one.
    """
    table = table or scratch_path(spark, "corpus_by_month")
    stored = maintenance.store_corpus_by_month(Tables(spark, folder).articles, table)
    return stored.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count("title").alias("n_titled"),
        F.sum(F.when(F.col("contents").isNull(), 1).otherwise(0)).cast("long").alias("n_null_contents"),
    )


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct, new and cumulative stems per publication month."""
    t, analyzer = _setup(spark, folder)
    docs = analysis.analyze_corpus(t.articles, analyzer, extra=("published_date",))
    dated = docs.where(F.col("published_date").isNotNull() & (F.col("published_date") != 0)).select(
        profiles.publication_month().alias("month"), F.array_distinct("terms").alias("terms")
    )
    # Three counts read it, so it is written once and the texts are stemmed once.
    dated = materialize(dated, "dated-terms")
    n_docs = dated.groupBy("month").agg(F.count(F.lit(1)).alias("n_docs"))
    pairs = dated.select("month", F.explode("terms").alias("term")).distinct()
    seen = pairs.groupBy("month").agg(F.count(F.lit(1)).alias("n_terms_seen"))
    first = pairs.groupBy("term").agg(F.min("month").alias("month")).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_new_terms")
    )
    # One row per month: a small table, so the running total is a cheap global window.
    months = n_docs.join(seen, "month", "left").join(first, "month", "left")
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "month", "n_docs",
        F.coalesce(F.col("n_terms_seen"), F.lit(0)).cast("long").alias("n_terms_seen"),
        F.coalesce(F.col("n_new_terms"), F.lit(0)).cast("long").alias("n_new_terms"),
    ).withColumn("vocabulary", F.sum("n_new_terms").over(w).cast("long"))


# --- feed -------------------------------------------------------------------------------


def dedupe_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feed message, stored as a table."""
    deduped = feedsrc.dedupe_feed(Tables(spark, folder).article_feed)
    path = scratch_path(spark, "feed_deduped")
    deduped.write.parquet(path)
    return spark.read.parquet(path)


def quarantine_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Feed messages whose payload does not decode, stored in their own table."""
    bad = feedsrc.quarantine_feed(Tables(spark, folder).article_feed)
    path = scratch_path(spark, "feed_quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's valid article messages in typed columns, stored as a table."""
    return with_block_values(materialize(feedsrc.ingest_feed(Tables(spark, folder).article_feed), "feed_articles"))


def upsert_feed_into_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus after the feed is merged, stored as a table."""
    t = Tables(spark, folder)
    merged = versions.upsert_feed_into_articles(t.articles, t.article_feed)
    return with_block_values(materialize(merged, "merged_corpus"))


def diff_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Articles that merging the feed added to the corpus, removed from it or changed."""
    t = Tables(spark, folder)
    merged = versions.upsert_feed_into_articles(t.articles, t.article_feed)
    return snapshots.diff_snapshots(analysis.dedupe_articles(t.articles).select(*ARTICLE_COLUMNS), merged)


def trending_terms(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often each day's articles use a term than those of the four weeks before."""
    t, analyzer = _setup(spark, folder)
    return trends.trending_terms(trends.feed_reports(t.article_feed, analyzer))


def feed_key_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable messages whose key is missing or differs from the payload id."""
    return profiles.feed_key_mismatches(Tables(spark, folder).article_feed)


def feed_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty keys with the most feed messages."""
    return profiles.feed_hot_keys(Tables(spark, folder).article_feed)


def out_of_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that arrive after a message with a later event time."""
    msgs = feedsrc.dedupe_feed(Tables(spark, folder).article_feed).select(
        "feed_offset", "article_key", "event_time", "received_at"
    )
    order = [F.col("received_at").asc(), F.col("feed_offset").asc()]
    marked = max_before(msgs, order, "event_time", "_latest_before")
    late = marked.where(F.col("_latest_before") > F.col("event_time"))
    return late.select(
        "feed_offset", "article_key", "event_time", "received_at",
        whole_seconds("received_at", "event_time").alias("lag_seconds"),
        whole_seconds("_latest_before", "event_time").alias("behind_seconds"),
    )


def whole_seconds(later: str, earlier: str):
    """Seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("long")


def article_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every article's version history, stored as a table."""
    t = Tables(spark, folder)
    history = versions.article_versions(t.articles, t.article_feed)
    path = scratch_path(spark, "article_versions")
    history.write.parquet(path)
    return spark.read.parquet(path)


def takedown_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed take-down, whether the article was live and whether it came back."""
    t = Tables(spark, folder)
    return versions.takedown_log(t.articles, t.article_feed)


def revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each revision changed from the version before it."""
    t = Tables(spark, folder)
    return versions.revision_changes(t.articles, t.article_feed)


# --- judgments and evaluation -------------------------------------------------------------


def resolve_judgments(spark: SparkSession, folder: str) -> DataFrame:
    """One label per judged (query, article), stored as a table."""
    resolved = evaluation.resolve_judgments(Tables(spark, folder).judgments)
    path = scratch_path(spark, "labels")
    resolved.write.parquet(path)
    return spark.read.parquet(path)


def assessor_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often each pair of assessors agrees."""
    return evaluation.assessor_agreement(Tables(spark, folder).judgments)


def judgment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Judgment counts per query."""
    t = Tables(spark, folder)
    return evaluation.judgment_profile(evaluation.resolve_judgments(t.judgments), t.queries, t.articles)


def evaluate_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, nDCG and average precision at ten of every judged query."""
    t, analyzer, idx = _index(spark, folder)
    hits = plan.search(idx, t.queries, analyzer)
    return evaluation.evaluate_rankings(hits, evaluation.resolve_judgments(t.judgments))


def evaluation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean quality over judged queries for both arithmetic modes."""
    t, analyzer, idx = _index(spark, folder)
    labels = evaluation.resolve_judgments(t.judgments)
    rows = []
    for mode in ("truncated", "exact"):
        hits = plan.search(idx, t.queries, analyzer, arithmetic=mode)
        rows.append(
            evaluation.summarize_evaluation(evaluation.evaluate_rankings(hits, labels)).select(
                F.lit(mode).alias("arithmetic"), "*"
            )
        )
    return rows[0].unionByName(rows[1])


def compare_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Per query, how the final ranking changes between the two arithmetic modes."""
    t, analyzer, idx = _index(spark, folder)
    return evaluation.compare_rankings(
        plan.search(idx, t.queries, analyzer), plan.search(idx, t.queries, analyzer, arithmetic="exact")
    )


def assessment_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Unjudged top hits of both modes, stored as a table for assessors."""
    t, analyzer, idx = _index(spark, folder)
    pool = evaluation.assessment_pool(
        plan.search(idx, t.queries, analyzer), plan.search(idx, t.queries, analyzer, arithmetic="exact"), t.judgments
    )
    path = scratch_path(spark, "assessment_pool")
    pool.write.parquet(path)
    return spark.read.parquet(path)


def judged_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every judgment with the article version that was live when it was given."""
    t = Tables(spark, folder)
    return versions.judged_versions(t.judgments, versions.article_versions(t.articles, t.article_feed))


def copies_of_takedowns(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of taken-down articles that stayed readable while the article was down."""
    t = Tables(spark, folder)
    return takedown_copies.copies_of_takedowns(t.articles, t.article_feed)


# --- index maintenance ------------------------------------------------------------------


def refresh_index(spark: SparkSession, folder: str) -> DataFrame:
    """Store the index of the stored corpus, refresh it with the feed and return its postings."""
    t, analyzer = _setup(spark, folder)
    stored = plan.build_index(t.articles, analyzer, path=scratch_path(spark, "index"))
    refreshed = maintenance.refresh_index(stored, t.articles, t.article_feed, analyzer, scratch_path(spark, "index"))
    return refreshed.postings


def nightly_refresh_search(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Merge the feed, refresh the index, answer every query and write the reports.

    Give each night its own ``work`` folder, and the same one again after a stop: the run
    then resumes behind its last finished step.  Without it, the run starts afresh.
    """
    t = Tables(spark, folder)
    return maintenance.nightly_refresh(
        t.articles, t.article_feed, t.queries, t.stopwords, work or scratch_path(spark, "nightly")
    )


def link_background_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten stored articles as background for every new article of the feed."""
    t, analyzer, idx = _index(spark, folder)
    return background.link_background(idx, t.articles, t.article_feed, analyzer)


def search_new_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Store rankings of even query ids, then answer only the new texts among all queries."""
    t, analyzer, idx = _index(spark, folder)
    store = scratch_path(spark, "results")
    maintenance.answer_new_queries(idx, t.queries.where(F.col("query_id") % 2 == 0), analyzer, store)
    return maintenance.answer_new_queries(idx, t.queries, analyzer, store)


# --- sketches and copies --------------------------------------------------------------------


def _dated_docs(spark: SparkSession, folder: str) -> DataFrame:
    t, analyzer = _setup(spark, folder)
    return analysis.analyze_corpus(t.articles, analyzer, extra=("published_date",))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct stems per publication month."""
    return sketches.approx_vocabulary_size(_dated_docs(spark, folder))


def vocabulary_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct stems per source, type and month, and at every coarser level."""
    t, analyzer = _setup(spark, folder)
    # The whole row decides which version of an id is its latest.
    corpus = analysis.dedupe_articles(analysis.filter_titled(t.articles))
    terms = analyzer.terms(analysis.document_text(analysis.paragraphs_column()))
    return sketches.vocabulary_rollup(corpus.select("source", "type", "published_date", terms.alias("terms")))


def approx_doc_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated quantiles of analyzed document length."""
    return sketches.approx_doc_length_quantiles(analyze_documents(spark, folder))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated hundred most frequent stems, in bounded memory."""
    t, analyzer = _setup(spark, folder)
    return sketches.approx_top_terms(analysis.analyze_documents(t.articles, analyzer))


def syndicated_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose analyzed text equals another document's."""
    t, analyzer = _setup(spark, folder)
    return sketches.syndicated_copies(analysis.analyze_documents(t.articles, analyzer))


def remove_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Store the corpus with one article per near-duplicate cluster; return every document's representative."""
    t, analyzer = _setup(spark, folder)
    docs = materialize(analysis.analyze_corpus(t.articles, analyzer, extra=("published_date",)), "analyzed")
    clusters = materialize(
        duplicates.near_duplicate_clusters(docs, docs.select("doc_id", "published_date")), "near_duplicate_clusters"
    )
    kept = clusters.where("doc_id = representative_id").select(F.col("doc_id").alias("id"))
    corpus = analysis.filter_titled(t.articles).join(kept, "id", "left_semi")
    analysis.latest_per_id(corpus).write.parquet(scratch_path(spark, "cleaned_corpus"))
    return clusters.join(docs.select("doc_id", "title"), "doc_id").select("representative_id", "doc_id", "title")


# --- streams ---------------------------------------------------------------------------------


def _feed_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/article_feed.parquet"


def feed_kind_counts_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per event hour and kind, counted over the feed read as a stream."""
    return streams.kind_counts_per_hour(streams.feed_stream(spark, _feed_path(folder)), scratch_path(spark, "hourly"))


def edit_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of feed activity per article key, over the feed read as a stream."""
    return streams.edit_bursts(streams.feed_stream(spark, _feed_path(folder)), scratch_path(spark, "bursts"))


def stream_burst_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Reports of finished bursts while the feed is read as a stream, and their corrections."""
    return bursts.burst_changes(streams.feed_stream(spark, _feed_path(folder)), scratch_path(spark, "burst_changes"))


def stream_standing_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts from the feed stream to every standing query an article matches."""
    t, analyzer = _setup(spark, folder)
    return streams.standing_query_alerts(
        streams.feed_stream(spark, _feed_path(folder)), analysis.analyze_queries(t.queries, analyzer), analyzer,
        scratch_path(spark, "alerts"),
    )


def stream_corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus statistics kept current while the feed stream is merged."""
    t, analyzer = _setup(spark, folder)
    return streams.corpus_stats_stream(
        streams.feed_stream(spark, _feed_path(folder)), t.articles, analyzer, scratch_path(spark, "stream_stats")
    )


def stream_upsert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus kept current while the feed is read as a stream."""
    stream = streams.feed_stream(spark, _feed_path(folder))
    return with_block_values(
        streams.merged_corpus(stream, Tables(spark, folder).articles, scratch_path(spark, "stream_corpus"))
    )


def tune_search_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Judged quality of the final ranking over a grid of thresholds and paragraph limits."""
    t = Tables(spark, folder)
    return tuning.tune_search_parameters(t.articles, t.queries, t.stopwords, t.judgments)


# --- corpus-scale analyses -----------------------------------------------------------------


def known_item_retrieval(spark: SparkSession, folder: str) -> DataFrame:
    """Every title used as a query: how many candidates it has and where its article ranks."""
    t, analyzer, idx = _index(spark, folder)
    stats = idx.corpus_stats()
    if stats is None:
        return spark.createDataFrame([], "doc_id string, n_terms int, n_candidates bigint, self_rank bigint, n_same_score bigint")
    titles = idx.docs.select(F.col("doc_id").alias("query_id"), F.col("title").alias("query"))
    analyzed = materialize(analysis.analyze_queries(titles, analyzer).where(F.size("terms") > 0), "analyzed-titles")
    # An article's own score needs only its own postings.
    terms = scoring.query_terms(analyzed).join(idx.lexicon.select("term", "cf"), "term")
    itself = terms.join(idx.postings, (F.col("query_id") == F.col("doc_id")) & (terms["term"] == idx.postings["term"])).drop(idx.postings["term"])
    own = scoring.score_documents(scoring.score_terms(itself, idx.lexicon, stats)).select("query_id", F.col("score").alias("own"))
    ranked = block_scores.rank_items(idx.postings, idx.lexicon, analyzed.join(own, "query_id"), stats)
    return analyzed.select("query_id", F.size("terms").cast("int").alias("n_terms")).join(ranked, "query_id").select(
        F.col("query_id").alias("doc_id"), "n_terms", "n_candidates", "self_rank", "n_same_score"
    )


def approx_near_duplicate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of documents whose 5-term shingle sets nearly coincide (MinHash, verified)."""
    t, analyzer = _setup(spark, folder)
    return duplicates.near_duplicate_pairs(analysis.analyze_documents(t.articles, analyzer))


def topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped into topics by their analyzed terms."""
    t, analyzer = _setup(spark, folder)
    docs = materialize(analysis.analyze_documents(t.articles, analyzer), "analyzed")
    return learning.topic_clusters(docs)


def _reranking_candidates(spark: SparkSession, folder: str):
    t, analyzer, idx, stats, aq = _hits(spark, folder)
    if stats is None:
        return t, None
    best = plan.best_of_queries(idx, aq, stats, learning.CANDIDATES)
    ranked = materialize(ranking.rank_results(best, k=learning.CANDIDATES), "candidates")
    # Everything else is needed for these candidates only.
    terms = scoring.query_terms(aq).join(idx.lexicon.select("term", "cf"), "term")
    matches = materialize(
        ranked.select("query_id", "doc_id").join(terms, "query_id").join(idx.postings, ["doc_id", "term"]), "candidate-terms"
    )
    exact = scoring.score_documents(scoring.score_terms(matches, idx.lexicon, stats, "exact"))
    matched = matches.groupBy("query_id", "doc_id").agg(
        F.count(F.lit(1)).alias("n_matched"), F.first("query_length").alias("query_length"),
        F.first("doc_length").alias("doc_length"),
    )
    cands = ranked.join(exact.withColumnRenamed("score", "score_exact"), ["query_id", "doc_id"]).join(
        matched, ["query_id", "doc_id"]
    )
    titled = cands.join(idx.docs.select("doc_id", "title"), "doc_id").join(aq.select("query_id", "terms"), "query_id")
    title_terms = analyzer.terms("title")
    with_title = titled.withColumn("_tt", title_terms).withColumn(
        "title_matched", F.size(F.filter("terms", lambda x: F.array_contains(F.col("_tt"), x)))
    ).drop("_tt", "terms", "title")
    return t, materialize(learning.ranking_features(with_title), "reranking-candidates")


def learn_to_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rerank each held-out query's best DPH candidates with a model learned from judgments."""
    t, cands = _reranking_candidates(spark, folder)
    if cands is None:
        return spark.createDataFrame([], "query_id bigint, rank int, doc_id string, score double")
    held_out = F.col("query_id") % 5 == 0
    labels = evaluation.resolve_judgments(t.judgments.where(~held_out)).select(
        "query_id", "doc_id", (F.col("relevance") >= 1).cast("double").alias("label")
    )
    training = cands.where(~held_out).join(labels, ["query_id", "doc_id"], "left").fillna(0.0, ["label"])
    classes = {r.label for r in training.select("label").distinct().collect()}
    test = cands.where(held_out)
    if classes != {0.0, 1.0}:
        # Nothing to learn from: keep the ranking model's order and scores.
        return test.where(F.col("rank") <= 10).select("query_id", F.col("rank").cast("int"), "doc_id", "score")
    model = learning.train_reranker(training)
    model.write().save(scratch_path(spark, "reranker"))
    return learning.rerank(model, test)
