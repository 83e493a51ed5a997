"""Approximate corpus statistics with bounded memory per task.

Each estimate is a mergeable sketch: tasks summarize their rows, and only the small
summaries cross the shuffle.

* distinct stems per month: HyperLogLog++ (``approx_count_distinct``) with 1% relative
  standard deviation;
* document-length quantiles: Greenwald-Khanna (``percentile_approx``) with rank error
  below 1 / 10,000, returning lengths that some document has;
* distinct stems per source, type and month: HyperLogLog sketches of 2**16 registers (0.4%
  standard error), stored for the finest groups and merged for every coarser level;
* most frequent stems: the frequent-items sketch (``approx_top_k``), whose count error
  is at most 3.5 / max_items_tracked of all terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.operators.profiles import publication_month
from newsrank.session import materialize

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
TOP_ITEMS_TRACKED = 16_384
ROLLUP_REGISTERS_LOG2 = 16


def approx_vocabulary_size(docs: DataFrame) -> DataFrame:
    """month, n_docs (exact), approx_terms per publication month (null month included).

    ``docs`` needs doc_id, terms and published_date.
    """
    dated = docs.select(publication_month().alias("month"), "terms")
    n_docs = dated.groupBy("month").agg(F.count(F.lit(1)).alias("n_docs"))
    terms = dated.select("month", F.explode("terms").alias("term")).groupBy("month").agg(
        F.approx_count_distinct("term", DISTINCT_RSD).alias("approx_terms")
    )
    # Both sides have one row per month; the null month joins null-safely.
    joined = n_docs.join(terms, n_docs["month"].eqNullSafe(terms["month"]), "left")
    return joined.select(
        n_docs["month"], "n_docs", F.coalesce(F.col("approx_terms"), F.lit(0)).cast("long").alias("approx_terms")
    )


def vocabulary_rollup(docs: DataFrame) -> DataFrame:
    """level, source, type, month, n_docs (exact), approx_terms for each group and its coarser totals.

    Level 3 is (source, type, month), 2 is (source, type), 1 is source and 0 everything; a null
    source, type or month is a group of its own.  ``docs`` needs terms, source, type and
    published_date, one row per document.  The terms are read once: coarser levels merge the
    sketches of the finest.
    """
    groups = ["source", "type", "month"]
    terms = docs.select("source", "type", publication_month().alias("month"), F.posexplode_outer("terms").alias("pos", "term"))
    finest = materialize(
        terms.groupBy(*groups).agg(
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_docs"),
            F.hll_sketch_agg("term", ROLLUP_REGISTERS_LOG2).alias("sketch"),
        ),
        "vocabulary_sketches",
    )
    merged = finest.rollup(*groups).agg(
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        F.sum("n_docs").alias("n_docs"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_terms"),
    )
    return merged.select("level", *groups, "n_docs", "approx_terms")


def approx_doc_length_quantiles(docs: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """q, length: approximate quantiles of doc_length, non-decreasing in q."""
    qs = [float(q) for q in quantiles]
    est = docs.agg(F.percentile_approx("doc_length", qs, QUANTILE_ACCURACY).alias("lengths"))
    return est.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("lengths").alias("length"))).alias(
            "i", "p"
        )
    ).select(F.col("p.q").alias("q"), F.col("p.length").cast("long").alias("length"))


def approx_top_terms(docs: DataFrame, k: int = 100) -> DataFrame:
    """term, approx_cf for (about) the ``k`` most frequent stems."""
    terms = docs.select(F.explode("terms").alias("term"))
    top = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {TOP_ITEMS_TRACKED})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("long").alias("approx_cf")
    )


def syndicated_copies(docs: DataFrame) -> DataFrame:
    """doc_id, group_id, group_size for documents whose non-empty term lists are identical.

    Documents group on a SHA-256 digest of their space-joined terms (terms never hold
    spaces, so the joined text is a faithful key); the grouped aggregate is partial
    before the shuffle, and documents find their group by an equi-join on the digest.
    """
    keyed = docs.where(F.size("terms") > 0).select(
        "doc_id", F.sha2(F.concat_ws(" ", "terms"), 256).alias("_key")
    )
    groups = keyed.groupBy("_key").agg(
        F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    return keyed.join(groups, "_key").select("doc_id", "group_id", "group_size")
