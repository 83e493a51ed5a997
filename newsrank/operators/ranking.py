"""Per-query ranking, title distances and the greedy near-duplicate filter.

``diversify`` walks each query's hits from best to worst (score descending, then
doc_id ascending) and keeps a hit only when fewer than ``k`` are kept and its title is
far enough from every title already kept.  A dropped hit never blocks a later one.

The walk is exact without ever holding a query's whole hit list in one row:

1. Take the best ``batch`` remaining hits of every query with a window limit (Spark
   plans a partial per-partition limit before the shuffle, so a hot query is cut on
   the map side).
2. Fold that sorted array with ``aggregate``, starting from the hits kept so far.
3. A query is finished when it keeps ``k`` hits or has no hits left.
4. For unfinished queries, drop every remaining hit whose title is near a kept title
   (it can never be kept), and repeat.  After that pruning the first remaining hit is
   always kept, so no query needs more than ``k`` rounds.

No round needs more than each query's best remaining hits, so ``diversify_best`` takes those of
the first round and asks for the next ones of the queries that are left unfinished.  The state
between rounds is at most ``k`` hits per unfinished query and is written as a table, so each
round starts from a short lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.functions.distance import title_distance, titles_far_apart
from newsrank.operators.sequences import number_within
from newsrank.session import materialize

DEFAULT_K = 10
DEFAULT_THRESHOLD = 0.5
DEFAULT_BATCH = 200

def hit_order() -> tuple[Column, Column]:
    """Best first: score descending, then doc_id ascending."""
    return (F.col("score").desc(), F.col("doc_id").asc())


def rank_results(hits: DataFrame, k: int | None = None) -> DataFrame:
    """query_id, rank, doc_id, score: hits numbered from 1 per query, optionally cut at ``k``.

    With a cut, a window limit keeps ``k`` rows per query in every task before the
    shuffle.  Without one, every hit needs its exact position, so the numbering is
    spread over range-partitioned chunks (a query may hold most of the hits).
    """
    hits = hits.select("query_id", "doc_id", "score")
    if k is not None:
        w = Window.partitionBy("query_id").orderBy(*hit_order())
        ranked = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(k))
    else:
        ranked = number_within(hits, ["query_id"], list(hit_order()), "rank")
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def title_distances(ranked: DataFrame, titles: DataFrame, k: int = DEFAULT_K, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """query_id, doc_a, doc_b, distance, is_near_duplicate for each pair of a query's top ``k`` hits."""
    top = ranked.where(F.col("rank") <= int(k)).join(titles.select("doc_id", "title"), "doc_id")
    a = top.select("query_id", F.col("rank").alias("rank_a"), F.col("doc_id").alias("doc_a"), F.col("title").alias("title_a"))
    b = top.select("query_id", F.col("rank").alias("rank_b"), F.col("doc_id").alias("doc_b"), F.col("title").alias("title_b"))
    pairs = a.join(b, "query_id").where(F.col("rank_a") < F.col("rank_b"))
    dist = title_distance(F.col("title_a"), F.col("title_b"))
    return pairs.select(
        "query_id", "doc_a", "doc_b", dist.alias("distance"), (dist < F.lit(float(threshold))).alias("is_near_duplicate")
    )


def _hit_struct(doc_id: Column, score: Column, title: Column) -> Column:
    return F.struct(doc_id.alias("doc_id"), score.alias("score"), title.alias("title"))


_EMPTY_KEPT = "array<struct<doc_id:string,score:double,title:string>>"


def _fold(kept: Column, window: Column, k: int, threshold: float | Column) -> Column:
    def step(acc: Column, h: Column) -> Column:
        keep = (F.size(acc) < F.lit(k)) & F.forall(acc, lambda x: titles_far_apart(x["title"], h["title"], threshold))
        return F.when(keep, F.concat(acc, F.array(_hit_struct(h["doc_id"], h["score"], h["title"])))).otherwise(acc)

    return F.aggregate(window, kept, step)


def _round(
    candidates: DataFrame, state: DataFrame | None, k: int, threshold: float | str, batch: int, keys: list[str]
) -> DataFrame:
    """One fold over the best ``batch`` candidates (keys, doc_id, score, title) of each group."""
    w = Window.partitionBy(*keys).orderBy(*hit_order())
    top = candidates.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= batch + 1)
    grouped = top.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("rn", "doc_id", "score", "title"))).alias("cands")
    )
    if state is None:
        grouped = grouped.withColumn("kept", F.array().cast(_EMPTY_KEPT))
    else:
        grouped = grouped.join(state.select(*keys, "kept"), keys)
    window = F.slice("cands", 1, batch)
    last = F.element_at(window, -1)
    threshold = F.col(threshold) if isinstance(threshold, str) else threshold
    return grouped.select(
        *keys,
        _fold(F.col("kept"), window, k, threshold).alias("kept"),
        last["score"].alias("last_score"),
        last["doc_id"].alias("last_doc_id"),
        (F.size("cands") > F.lit(batch)).alias("has_more"),
    ).withColumn("done", (F.size("kept") >= F.lit(k)) | ~F.col("has_more"))


def _after_boundary(
    hits: DataFrame, titles: DataFrame, state: DataFrame, threshold: float | str, keys: list[str]
) -> DataFrame:
    """Hits of unfinished groups past the last folded hit and far from every kept title."""
    # Hits that hold for every threshold come without it, and meet each threshold's state.
    shared = [key for key in keys if key in hits.columns]
    joined = hits.join(state.select(*keys, "kept", "last_score", "last_doc_id"), shared)
    threshold = F.col(threshold) if isinstance(threshold, str) else threshold
    later = (F.col("score") < F.col("last_score")) | (
        (F.col("score") == F.col("last_score")) & (F.col("doc_id") > F.col("last_doc_id"))
    )
    far = F.forall("kept", lambda x: titles_far_apart(x["title"], F.col("title"), threshold))
    return joined.where(later).join(titles, "doc_id").where(far).select(*keys, "doc_id", "score", "title")


def diversify(
    hits: DataFrame,
    titles: DataFrame,
    k: int = DEFAULT_K,
    threshold: float | str = DEFAULT_THRESHOLD,
    batch: int = DEFAULT_BATCH,
    keys: tuple[str, ...] = ("query_id",),
) -> DataFrame:
    """keys, rank, doc_id, score, title: the greedy top-``k`` without near-duplicate titles.

    ``keys`` name the groups that are walked separately (by default one per query).
    ``threshold`` is a number, or the name of a column holding each group's threshold,
    so that several thresholds can be walked in one pass.
    """
    extra = [threshold] if isinstance(threshold, str) and threshold not in keys else []
    # Every round reads the hits again; writing them once spares re-running the scoring.
    hits = materialize(hits.select(*keys, *extra, "doc_id", "score"), "greedy-hits")
    return diversify_best(hits, lambda pending: hits, titles, k, threshold, batch, keys)


def diversify_best(
    best: DataFrame,
    rest: Callable[[DataFrame], DataFrame],
    titles: DataFrame,
    k: int = DEFAULT_K,
    threshold: float | str = DEFAULT_THRESHOLD,
    batch: int = DEFAULT_BATCH,
    keys: tuple[str, ...] = ("query_id",),
) -> DataFrame:
    """Like :func:`diversify`, from the ``batch + 1`` best hits of each group at least.

    ``rest`` is called only if some group keeps fewer than ``k`` of its best hits and has others, and
    then before each round.  Its argument holds the unfinished groups with their ``kept`` hits and the
    ``last_score`` and ``last_doc_id`` looked at.  It gives all their hits, or at least the ``batch + 1``
    best that follow and are far from the kept titles; of equal titles it may leave out all but the best.
    """
    if k < 1 or batch < 1:
        raise ValueError("k and batch must be positive")
    keys = list(keys) + ([threshold] if isinstance(threshold, str) and threshold not in keys else [])
    titles = titles.select("doc_id", "title")

    # First round: titles are looked up only for each group's best batch + 1 hits.
    w = Window.partitionBy(*keys).orderBy(*hit_order())
    first = best.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= batch + 1).drop("rn")
    state = materialize(_round(first.join(titles, "doc_id"), None, k, threshold, batch, keys), "greedy-state")
    finished = [state.where("done")]
    pending = state.where(~F.col("done"))
    rounds = 1
    while pending.limit(1).count() > 0:
        rounds += 1
        if rounds > k + 1:
            raise RuntimeError("greedy filter did not converge")
        hits = rest(pending)
        # Only unfinished queries are revisited; their titles are needed for pruning.
        candidates = _after_boundary(hits, titles, pending, threshold, keys)
        nxt = _round(candidates, pending, k, threshold, batch, keys)
        # A group whose remaining hits were all pruned keeps what it has.
        carried = pending.join(nxt.select(*keys), keys, "left_anti").withColumn("done", F.lit(True))
        state = materialize(nxt.unionByName(carried), "greedy-state")
        finished.append(state.where("done"))
        pending = state.where(~F.col("done"))

    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.select(*keys, F.posexplode("kept").alias("pos0", "hit")).select(
        *keys,
        (F.col("pos0") + 1).cast("int").alias("rank"),
        F.col("hit.doc_id").alias("doc_id"),
        F.col("hit.score").alias("score"),
        F.col("hit.title").alias("title"),
    )


def collect_rankings(results: DataFrame) -> DataFrame:
    """One row per query: query_id, query and its hits as an array sorted by rank."""
    hit = F.struct(
        F.col("rank").cast("int").alias("rank"), "doc_id", "score", "title"
    )
    return results.groupBy("query_id", "query").agg(F.array_sort(F.collect_list(hit)).alias("results"))
