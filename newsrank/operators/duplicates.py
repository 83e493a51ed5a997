"""Near-duplicate articles by MinHash locality-sensitive hashing.

Each document with at least ``shingle`` terms becomes the set of its runs of
``shingle`` consecutive terms, hashed to 64 bits.  A MinHash signature of
``bands * rows`` values is computed with whole-stage-generated hash aggregates over the
exploded shingles; documents that agree on all ``rows`` values of some band become
candidates.  Every candidate pair is then verified with its exact Jaccard similarity,
so no listed pair is below ``min_similarity`` and each listed similarity is exact.
Documents sharing one shingle set are hashed once, through a representative.

With 10 bands of 4 rows a pair of similarity 0.9 becomes a candidate with probability
1 - (1 - 0.9^4)^10 > 0.9999.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.operators.components import components
from newsrank.session import materialize

SHINGLE = 5
BANDS = 10
ROWS = 4
MIN_SIMILARITY = 0.5
#: Sets at least this similar that share a bucket always end in one cluster.
NEAR = 0.9


def shingle_sets(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, shingles: distinct 64-bit hashes of each run of ``shingle`` terms."""
    long_enough = F.size("terms") >= shingle
    # The guard sits inside the expression too: the optimizer may evaluate it before the filter.
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - shingle + 1, F.lit(1)))
    hashed = F.when(long_enough, F.transform(starts, lambda i: F.xxhash64(F.slice("terms", i, shingle))))
    return docs.where(long_enough).select("doc_id", F.array_distinct(hashed).alias("shingles"))


def minhash_signatures(sets: DataFrame, n_hashes: int) -> DataFrame:
    """doc_id, sig: the ``n_hashes`` MinHash values of each shingle set."""
    exploded = sets.select("doc_id", F.explode("shingles").alias("s"))
    mins = [F.min(F.xxhash64(F.lit(i), F.col("s"))).alias(f"h{i}") for i in range(n_hashes)]
    return exploded.groupBy("doc_id").agg(*mins).select(
        "doc_id", F.array(*[F.col(f"h{i}") for i in range(n_hashes)]).alias("sig")
    )


def shared_sets(sets: DataFrame) -> DataFrame:
    """doc_id, rep, shingles: each document with the smallest doc_id holding the same set.

    The representative is a grouped ``min`` (partial before the shuffle), so a set held
    by a third of all documents costs one row per task; the join back to every document
    is an equi-join that adaptive execution splits when one set is hot.
    """
    keyed = sets.select("doc_id", F.array_sort("shingles").alias("shingles")).withColumn(
        "_h", F.xxhash64("shingles")
    )
    reps = keyed.groupBy("_h", "shingles").agg(F.min("doc_id").alias("rep"))
    return keyed.join(reps, ["_h", "shingles"]).select("doc_id", "rep", "shingles")


def _buckets(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """doc_id, band, bucket: the hash bucket of each set in every band."""
    return minhash_signatures(sets, bands * rows).select(
        "doc_id",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))
        ).alias("band", "bucket"),
    )


def _verified(candidates: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """doc_a, doc_b, similarity for the candidates whose Jaccard similarity is high enough."""
    sa = sets.select(F.col("doc_id").alias("doc_a"), F.col("shingles").alias("sa"))
    sb = sets.select(F.col("doc_id").alias("doc_b"), F.col("shingles").alias("sb"))
    both = candidates.join(sa, "doc_a").join(sb, "doc_b")
    sim = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    return both.select("doc_a", "doc_b", sim.alias("similarity")).where(F.col("similarity") >= min_similarity)


def _verified_pairs(sets: DataFrame, bands: int, rows: int, min_similarity: float) -> DataFrame:
    """doc_a, doc_b, similarity for LSH candidates among ``sets`` with verified Jaccard."""
    banded = materialize(_buckets(sets, bands, rows), "buckets")
    a = banded.select("band", "bucket", F.col("doc_id").alias("doc_a"))
    b = banded.select("band", "bucket", F.col("doc_id").alias("doc_b"))
    candidates = a.join(b, ["band", "bucket"]).where(F.col("doc_a") < F.col("doc_b")).select("doc_a", "doc_b").distinct()
    return _verified(candidates, sets, min_similarity)


def near_duplicate_pairs(
    docs: DataFrame,
    shingle: int = SHINGLE,
    bands: int = BANDS,
    rows: int = ROWS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """doc_a, doc_b, similarity for verified near-duplicate pairs (doc_a < doc_b).

    Documents with the same shingle set are hashed and verified once, through their
    representative; their pairs are listed at the end.  Copies of one text therefore
    never fill a band bucket: every bucket pair is a pair of distinct sets, and the
    only pairs formed beyond the candidates are the listed ones.
    """
    # Several joins read each of these tables, so they are written once and the texts are analyzed once.
    members = materialize(shared_sets(materialize(shingle_sets(docs, shingle), "shingles")), "shingle-sets")
    distinct_sets = members.where(F.col("doc_id") == F.col("rep")).select("doc_id", "shingles")
    between = _verified_pairs(distinct_sets, bands, rows, min_similarity)
    m = members.select("doc_id", "rep")
    ma = m.select(F.col("rep").alias("doc_a"), F.col("doc_id").alias("x"))
    mb = m.select(F.col("rep").alias("doc_b"), F.col("doc_id").alias("y"))
    spread = between.join(ma, "doc_a").join(mb, "doc_b").select(
        F.least("x", "y").alias("doc_a"), F.greatest("x", "y").alias("doc_b"), "similarity"
    )
    same = m.alias("p").join(m.alias("q"), "rep").where(F.col("p.doc_id") < F.col("q.doc_id")).select(
        F.col("p.doc_id").alias("doc_a"), F.col("q.doc_id").alias("doc_b"), F.lit(1.0).alias("similarity")
    )
    return spread.unionByName(same)


def _bucket_links(banded: DataFrame, sets: DataFrame) -> DataFrame:
    """doc_a, doc_b: verified pairs that connect all sets of one bucket that are ``NEAR`` similar.

    In each round some sets of every bucket lead, and the others are compared with them.  The
    leaders leave the bucket, and so does a set so similar to a leader that, by the triangle
    inequality of the Jaccard distance, all sets near it were linked to that leader as well.
    The number of leaders doubles, so rounds grow with the logarithm of the largest bucket;
    leaders are drawn evenly, so a large group of near copies leaves in an early round.
    """
    settled = MIN_SIMILARITY + (1 - NEAR)
    bucket, links, leaders = ["band", "bucket"], [], 1
    while True:
        sizes = banded.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).where("n > 1")
        drawn = F.pmod(F.xxhash64(F.lit(leaders), "band", "doc_id"), F.lit(1 << 30)) / (1 << 30) * F.col("n") < leaders
        members = materialize(
            banded.join(sizes, bucket).select(*bucket, "doc_id", ((F.col("doc_id") == F.col("first")) | drawn).alias("leads")),
            "bucket-members",
        )
        first = members.where("leads").select(*bucket, F.col("doc_id").alias("doc_a"))
        met = members.join(first, bucket).where("doc_a < doc_id or (doc_a > doc_id and not leads)").select(
            *bucket, "doc_a", F.col("doc_id").alias("doc_b")
        )
        found = materialize(_verified(met.select("doc_a", "doc_b").distinct(), sets, MIN_SIMILARITY), "bucket-links")
        links.append(found.select("doc_a", "doc_b"))
        left = met.join(found.where(F.col("similarity") >= settled), ["doc_a", "doc_b"]).select(
            *bucket, F.col("doc_b").alias("doc_id")
        )
        banded = materialize(
            members.where("not leads").select(*bucket, "doc_id").join(left, [*bucket, "doc_id"], "left_anti"), "buckets"
        )
        if banded.isEmpty():
            return reduce(DataFrame.unionByName, links)
        leaders *= 2


def near_duplicate_clusters(docs: DataFrame, published: DataFrame) -> DataFrame:
    """representative_id, doc_id for every document: the earliest published one of its cluster.

    ``published`` holds doc_id and published_date; null and 0 count as latest, and ties go to
    the smallest doc_id.  Sets are compared only with a few leaders of each of their buckets, so
    the work stays linear however many near copies a text has (see ``_bucket_links``).
    """
    members = materialize(shared_sets(shingle_sets(docs)), "shingle-sets")
    sets = members.where(F.col("doc_id") == F.col("rep")).select("doc_id", "shingles")
    banded = materialize(_buckets(sets, BANDS, ROWS), "buckets")
    links = _bucket_links(banded, sets)
    linked = components(links.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))

    of_set = members.select("doc_id", "rep").join(linked.withColumnRenamed("node", "rep"), "rep", "left").select(
        "doc_id", F.coalesce("component", "rep").alias("cluster")
    )
    # Documents too short for a shingle are clusters of their own.
    date = F.when(F.col("published_date") != 0, F.col("published_date"))
    clustered = published.join(of_set, "doc_id", "left").select(
        "doc_id", F.coalesce("cluster", "doc_id").alias("cluster"), date.alias("date")
    )
    earliest = clustered.groupBy("cluster").agg(
        F.min(F.struct(F.col("date").isNull().alias("undated"), "date", "doc_id"))["doc_id"].alias("representative_id")
    )
    return clustered.join(earliest, "cluster").select("representative_id", "doc_id")
