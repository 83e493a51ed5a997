"""Scores of many queries over many documents, block by block.

Common terms pair a query with a large share of the corpus, so its hits outnumber queries and
documents by far.  They are therefore reduced where they arise:

1. A document's weight for a term does not depend on the query.  Spark computes it once per posting
   and gathers the weights of each document in one row.
2. Documents and queries are dealt to blocks, and each pair of blocks is one group.  There a query's
   score is the sum of its terms' weights, added in the order of the query, so that copies of a
   document tie exactly and the result does not depend on partitioning.
3. Only what is asked for leaves the group: the best hits, a count, a rank, or every hit.

Where equal titles are to be shown once, only the best hit of each title counts as a hit, so that many
copies of an article never fill the list of a query's best ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrank.functions.distance import far_from_all
from newsrank.operators.index import CorpusStats
from newsrank.operators.scoring import query_terms, score_terms
from newsrank.session import materialize

#: Documents in a block, most queries in one, and queries that are worth a block of their own.
DOCS, QUERIES, FEW_QUERIES = 1 << 15, 1 << 16, 1 << 10
#: Rows that leave a group at a time.
ROWS = 1 << 16


class _Block:
    """The documents and queries of one group."""

    def __init__(self, rows: pa.Table):
        is_doc = pc.is_null(rows["query_length"])
        docs, self.queries = rows.filter(is_doc), rows.filter(pc.invert(is_doc))
        docs = docs.take(pc.sort_indices(docs, sort_keys=[("doc_id", "ascending")], null_placement="at_start"))
        self.doc_ids, self.query_ids = docs["doc_id"].combine_chunks(), self.queries["query_id"].combine_chunks()
        terms, n_terms = _flat(docs["terms"])
        order = np.argsort(terms, kind="stable")
        self._terms = terms[order]
        self._places = np.repeat(np.arange(len(docs)), n_terms)[order]
        self._weights = _flat(docs["weights"])[0][order]
        #: What documents with equal titles have in common, if equal titles count once; and a number for it.
        self.names = docs["name"].combine_chunks()
        self.titles = self.names.dictionary_encode().indices.to_numpy(zero_copy_only=False)

    def scores(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query with candidates: its number, their places (ascending) and their scores."""
        terms, n_terms = _flat(self.queries["terms"])
        begin, end = np.searchsorted(self._terms, terms, "left"), np.searchsorted(self._terms, terms, "right")
        lengths = self.queries["query_length"].to_numpy()
        total, held = np.zeros(len(self.doc_ids)), np.zeros(len(self.doc_ids), bool)
        last = np.cumsum(n_terms)
        for q, (first, stop) in enumerate(zip(last - n_terms, last, strict=True)):
            for t in range(first, stop):
                places = self._places[begin[t] : end[t]]
                total[places] += self._weights[begin[t] : end[t]]
                held[places] = True
            found = np.flatnonzero(held)
            if len(found):
                yield q, found, total[found] / lengths[q]
                total[found], held[found] = 0.0, False


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a row, and the length of each list."""
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(lists).to_numpy(zero_copy_only=False)


def _namesakes(titles: DataFrame) -> DataFrame:
    """doc_id and, as its name, the smallest doc_id with an equal title (null: empty)."""
    named = titles.select("doc_id", F.coalesce("title", F.lit("")).alias("title"))
    return named.join(named.groupBy("title").agg(F.min("doc_id").alias("name")), "title").select("doc_id", "name")


def _over_blocks(
    postings: DataFrame, lexicon: DataFrame, queries: DataFrame, stats: CorpusStats, arithmetic: str,
    answer: Callable[[_Block], Iterable[pa.RecordBatch]], columns: str, docs_in_block: int, names: DataFrame | None = None,
    known_of_query: tuple[str, ...] = (), few_queries: int = FEW_QUERIES,
) -> DataFrame:
    """What ``answer`` makes of each block: ``query_id`` and ``columns``.

    ``queries`` hold query_id, terms and the columns ``known_of_query`` that an answer needs.
    With ``names`` (doc_id, name) the blocks know which documents have equal titles.
    """
    asked = materialize(queries.select("query_id", "terms", *known_of_query), "asked")
    positions = query_terms(asked)
    known = positions.select("term").distinct().join(lexicon.select("term", "cf"), "term")
    known = materialize(known.withColumn("number", F.monotonically_increasing_id()), "asked-terms")

    weighed = score_terms(postings.join(known, "term"), lexicon, stats, arithmetic)
    docs = weighed.groupBy("doc_id").agg(F.collect_list(F.struct("number", "term_score")).alias("held"))
    if names is None:
        docs = docs.withColumn("name", F.lit(None).cast("string"))
    else:
        docs = docs.join(names, "doc_id")
    in_order = F.array_sort(F.collect_list(F.struct("pos", "number")))
    numbered = positions.join(known, "term").groupBy("query_id", "query_length").agg(in_order.alias("asked"))
    if known_of_query:
        numbered = numbered.join(asked.select("query_id", *known_of_query), "query_id")

    doc_blocks = -(-stats.n_docs // docs_in_block)
    n_queries = asked.count()
    spread = min(-(-n_queries // few_queries), -(-2 * postings.sparkSession.sparkContext.defaultParallelism // doc_blocks))
    query_blocks = max(1, spread, -(-n_queries // QUERIES))

    def block(key: str, n: int):
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    id_type = queries.schema["query_id"].dataType
    docs = docs.select(
        block("doc_id", doc_blocks).alias("doc_block"), each(query_blocks).alias("query_block"), "doc_id",
        F.lit(None).cast(id_type).alias("query_id"), F.lit(None).cast("int").alias("query_length"),
        F.col("held.number").alias("terms"), F.col("held.term_score").alias("weights"), "name",
        *[F.lit(None).cast(asked.schema[c].dataType).alias(c) for c in known_of_query],
    )
    numbered = numbered.select(
        each(doc_blocks).alias("doc_block"), block("query_id", query_blocks).alias("query_block"),
        F.lit(None).cast("string").alias("doc_id"), "query_id", "query_length",
        F.col("asked.number").alias("terms"), F.lit(None).cast("array<double>").alias("weights"),
        F.lit(None).cast("string").alias("name"), *known_of_query,
    )

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from answer(_Block(pa.Table.from_batches(batches)))

    # Groups are few and take long for their size, so they must not be put together by size.
    groups = docs.unionByName(numbered).repartition(2 * doc_blocks * query_blocks, "doc_block", "query_block")
    return groups.groupBy("doc_block", "query_block").applyInArrow(answered, f"query_id {id_type.simpleString()}, {columns}")


def _best(scores: np.ndarray, most: int) -> np.ndarray:
    """Where the ``most`` highest scores are, best first; of equal ones the first count."""
    if len(scores) <= most:
        return np.argsort(-scores, kind="stable")
    able = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return able[np.argsort(-scores[able], kind="stable")[:most]]


def _best_titles(scores: np.ndarray, titles: np.ndarray, most: int | None) -> np.ndarray:
    """Where the best hits of the ``most`` best titles are, or of all titles."""
    looked_at = len(scores) if most is None else most
    while True:
        best = _best(scores, looked_at)
        firsts = np.sort(np.unique(titles[best], return_index=True)[1])
        if looked_at >= len(scores) or len(firsts) >= most:
            return best[firsts[:most]]
        looked_at *= 4


def _hits(
    block: _Block, choose: Callable[[int, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], with_namesakes: bool = False
) -> Iterator[pa.RecordBatch]:
    """The hits that ``choose`` takes of each query's places and scores; with their namesakes if those are other documents."""

    def batch() -> pa.RecordBatch:
        of_query = np.repeat([q for q, _, _ in found], [len(p) for _, p, _ in found])
        places, scores = (np.concatenate([x[i] for x in found]) for i in (1, 2))
        columns = {"query_id": block.query_ids.take(pa.array(of_query)), "doc_id": block.doc_ids.take(pa.array(places)), "score": pa.array(scores)}
        if with_namesakes:
            namesakes = block.names.take(pa.array(places))
            columns["namesake"] = pc.if_else(pc.equal(namesakes, columns["doc_id"]), None, namesakes)
        return pa.RecordBatch.from_pydict(columns)

    found, n = [], 0
    for q, places, scores in block.scores():
        places, scores = choose(q, places, scores)
        if len(places):
            found.append((q, places, scores))
        n += len(places)
        if n >= ROWS:
            yield batch()
            found, n = [], 0
    if found:
        yield batch()


def all_hits(
    postings: DataFrame, lexicon: DataFrame, queries: DataFrame, stats: CorpusStats, arithmetic: str = "truncated",
    docs_in_block: int = DOCS,
) -> DataFrame:
    """query_id, doc_id, score for every document that holds a term of a query (query_id, terms)."""
    answer = lambda block: _hits(block, lambda q, places, scores: (places, scores))
    return _over_blocks(postings, lexicon, queries, stats, arithmetic, answer, "doc_id string, score double", docs_in_block)


def best_hits(
    postings: DataFrame, lexicon: DataFrame, queries: DataFrame, stats: CorpusStats, most: int | None,
    arithmetic: str = "truncated", docs_in_block: int = DOCS, titles: DataFrame | None = None,
) -> DataFrame:
    """query_id, doc_id, score of each query's ``most`` best hits (score descending, then doc_id).

    With ``titles`` (doc_id, title of every document) a hit counts only if it is the best of its title;
    ``most`` may then be None, for all titles.
    """
    by_title = titles is not None

    def answer(block: _Block) -> Iterator[pa.RecordBatch]:
        def choose(q: int, places: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            best = _best_titles(scores, block.titles[places], most) if by_title else _best(scores, most)
            return places[best], scores[best]

        return _hits(block, choose, by_title)

    columns = "doc_id string, score double" + ", namesake string" * by_title
    hits = _over_blocks(postings, lexicon, queries, stats, arithmetic, answer, columns, docs_in_block, _namesakes(titles) if by_title else None)
    order = (F.col("score").desc(), F.col("doc_id").asc())
    if by_title:
        if most is not None:
            # Both windows then find a query's hits in one place.
            hits = hits.repartition("query_id")
        of_title = Window.partitionBy("query_id", F.coalesce("namesake", "doc_id")).orderBy(*order)
        hits = hits.withColumn("place", F.row_number().over(of_title)).where(F.col("place") == 1).drop("place", "namesake")
    if most is None:
        return hits
    w = Window.partitionBy("query_id").orderBy(*order)
    return hits.withColumn("place", F.row_number().over(w)).where(F.col("place") <= most).drop("place")


def next_hits(
    postings: DataFrame, lexicon: DataFrame, queries: DataFrame, stats: CorpusStats, titles: DataFrame, most: int,
    arithmetic: str = "truncated", docs_in_block: int = DOCS,
) -> DataFrame:
    """query_id, doc_id, score of the hits with which a title filter goes on: the ``most`` best ones and perhaps some more.

    ``queries`` hold query_id, terms, the ``last_score`` and ``last_doc_id`` that were looked at, the ``kept``
    titles and the ``threshold`` of their distance.  Hits up to the last one or near a kept title are left out,
    and so are hits with the title of a better one, unless the threshold keeps equal titles.
    """

    def answer(block: _Block) -> Iterator[pa.RecordBatch]:
        last_score, threshold = (block.queries[c].to_numpy() for c in ("last_score", "threshold"))
        last_ids = block.queries["last_doc_id"].to_numpy()
        after = np.searchsorted(block.doc_ids.to_numpy(zero_copy_only=False), last_ids, "right")

        def choose(q: int, places: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            later = (scores < last_score[q]) | ((scores == last_score[q]) & (places >= after[q]))
            places, scores = places[later], scores[later]
            if threshold[q] <= 0:
                best = _best(scores, most)
                return places[best], scores[best]
            kept = block.queries["kept"][q].as_py()
            chosen, seen, looked_at, n = [], np.zeros(0, int), 0, 0
            while looked_at < len(scores) and n < most:
                best = _best(scores, max(most, 2 * looked_at))[looked_at:]
                looked_at += len(best)
                titles = block.titles[places[best]]
                firsts = np.sort(np.unique(titles, return_index=True)[1])
                firsts = firsts[~np.isin(titles[firsts], seen)]
                seen = np.concatenate([seen, titles[firsts]])
                best = best[firsts]
                far = far_from_all(block.names.take(pa.array(places[best])).to_pylist(), kept, threshold[q])
                chosen.append(best[far])
                n += len(chosen[-1])
            best = np.concatenate(chosen)[:most] if chosen else np.zeros(0, int)
            return places[best], scores[best]

        return _hits(block, choose)

    names = titles.select("doc_id", F.coalesce("title", F.lit("")).alias("name"))
    columns, known = "doc_id string, score double", ("last_score", "last_doc_id", "kept", "threshold")
    return _over_blocks(postings, lexicon, queries, stats, arithmetic, answer, columns, docs_in_block, names, known, few_queries=16)


def count_candidates(
    postings: DataFrame, lexicon: DataFrame, queries: DataFrame, stats: CorpusStats, docs_in_block: int = DOCS
) -> DataFrame:
    """query_id, n_candidates: how many documents hold a term of each query that has any."""

    def answer(block: _Block) -> Iterator[pa.RecordBatch]:
        found = [(q, len(places)) for q, places, _ in block.scores()]
        if found:
            of_query, n = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([block.query_ids.take(pa.array(of_query)), pa.array(n, pa.int64())], ["query_id", "n"])

    counts = _over_blocks(postings, lexicon, queries, stats, "truncated", answer, "n bigint", docs_in_block)
    return counts.groupBy("query_id").agg(F.sum("n").alias("n_candidates"))


def rank_items(
    postings: DataFrame, lexicon: DataFrame, queries: DataFrame, stats: CorpusStats, docs_in_block: int = DOCS
) -> DataFrame:
    """query_id, n_candidates, self_rank, n_same_score for queries that each look for one document.

    ``query_id`` is that document's id and ``own`` its score for the query.
    """

    def answer(block: _Block) -> Iterator[pa.RecordBatch]:
        items, own = block.query_ids, block.queries["own"].to_numpy()
        ids = block.doc_ids.to_numpy(zero_copy_only=False)
        # Documents before this place have smaller ids than the item.
        before = np.searchsorted(ids, items.to_numpy(zero_copy_only=False))
        found = []
        for q, places, scores in block.scores():
            same = places[scores == own[q]]
            earlier = np.searchsorted(same, before[q])
            itself = earlier < len(same) and ids[same[earlier]] == items[q].as_py()
            found.append((q, len(places), np.count_nonzero(scores > own[q]) + earlier, len(same) - itself))
        if found:
            of_query, *counts = (np.array(x) for x in zip(*found, strict=True))
            columns = [items.take(pa.array(of_query)), *[pa.array(x, pa.int64()) for x in counts]]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "n", "better", "same"])

    counts = _over_blocks(
        postings, lexicon, queries, stats, "truncated", answer, "n bigint, better bigint, same bigint", docs_in_block,
        known_of_query=("own",),
    )
    return counts.groupBy("query_id").agg(
        F.sum("n").alias("n_candidates"), (F.sum("better") + 1).alias("self_rank"), F.sum("same").alias("n_same_score")
    )
