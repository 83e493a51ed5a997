"""Aligns the tokens of two tokenizers over the same texts, and counts which ids go together.

Tokenizer A is a byte-level ``tokenizers`` file, B a SentencePiece model.  Both see a text with a
space in front of it, as bytes.  Places where a token of each ends cut the text into groups.

The shorter list of ends drives the search: each of its ends gallops into the longer list, by steps
that double until they pass it and then by halves.  Where it finds its equal, a group ends.  How far
the rank in the longer list moves from one end to the next tells which of its tokens overlap.

How often two ids overlap is counted over all documents.  To bring these counts back to the
documents, the most frequent pairs (a bounded number) are sent to every task, which settles nearly
all links; the rest are joined.

Texts that are null or empty, or that the tokens of either side don't give back byte for byte, have
no tokens: their counts are zero and their groups empty.  Repeated rows count each time; repeated
and null ids are kept apart.  An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.llm.byte_pairs import byte_pairs
from newsrank.llm.worker_state import kept
from newsrank.session import materialize

#: Characters that are encoded at a time, and pairs of ids that are sent to every task.
CHARACTERS, FREQUENT = 1 << 20, 1 << 20
#: A pair of ids in one number: A's id times this plus B's.
PAIR = 1 << 32

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<pair: long, times: int>>"
)


def ranks(shorter: list[int], longer: list[int]) -> list[int]:
    """For each end in ``shorter``, the index of the first one in ``longer`` that isn't before it.

    Both lists ascend, and their last ends are equal.
    """
    at, found = 0, []
    for end in shorter:
        if longer[at] < end:
            at += 1
            if longer[at] < end:
                step = 1
                while at + step < len(longer) and longer[at + step] < end:
                    at += step
                    step *= 2
                at = bisect_left(longer, end, at + 1, min(at + step, len(longer)))
        found.append(at)
    return found


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Indices of the tokens of A and of B in each overlapping pair, and of the last ones of each group."""
    swapped = len(b_ends) < len(a_ends)
    shorter, longer = (b_ends, a_ends) if swapped else (a_ends, b_ends)
    rank = np.array(ranks(shorter.tolist(), longer.tolist()))
    common = longer[rank] == shorter
    first = np.r_[0, (rank + common)[:-1]]
    times = rank - first + 1
    mine = np.repeat(np.arange(len(shorter)), times)
    theirs = np.arange(len(mine)) - np.repeat(np.cumsum(times) - times - first, times)
    pairs = (mine, theirs, np.flatnonzero(common), rank[common])
    return (pairs[1], pairs[0], pairs[3], pairs[2]) if swapped else pairs


class _Side:
    """What is known of one tokenizer's ids: their bytes, lengths, and names followed by a separator."""

    def __init__(self, entries: list[bytes], ends_group: str):
        self.entries = entries
        self.length = np.array([len(e) for e in entries])
        self._names = np.array([[f"{i},", f"{i}{ends_group}"] for i in range(len(entries))], object)

    def text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.entries.__getitem__, ids))

    def names(self, ids: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        ending = np.zeros(len(ids), np.int8)
        ending[lasts] = 1
        return self._names[ids, ending]


class _Aligner:
    def __init__(self, byte_level: str, model: str):
        from sentencepiece import SentencePieceProcessor

        self._a, self._b = byte_pairs(byte_level), SentencePieceProcessor(model_file=model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        as_bytes = [
            bytes([int(p[1:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self._sides = _Side(self._a.entries, "|"), _Side(as_bytes, ";")

    def __call__(self, texts: list[str]) -> Iterator[tuple]:
        """For each text its numbers of tokens, groups and links, its groups, and its pairs of ids."""
        spaced = [f" {text}" for text in texts]
        a_ids, ends = self._a.encode(pa.array(spaced, pa.string()), special=False)
        a_ids = np.split(a_ids.astype(np.int64), ends[1:-1])
        for text, of_a, pieces in zip(spaced, a_ids, self._b.encode(texts, num_threads=1), strict=True):
            # Byte-level ids always give the text back; pieces don't if it holds their sign for a space.
            if text == " " and not pieces or self._sides[1].text(pieces) != text.encode():
                yield 0, 0, 0, 0, "", ((), ())
                continue
            ids = of_a, np.array(pieces, np.int64)
            a, b, a_lasts, b_lasts = overlaps(*(np.cumsum(side.length[i]) for side, i in zip(self._sides, ids)))
            pair, times = np.unique(ids[0][a] * PAIR + ids[1][b], return_counts=True)
            yield len(ids[0]), len(ids[1]), len(a_lasts), len(a), self._written(ids, a_lasts, b_lasts), (pair, times)

    def _written(self, ids: tuple[np.ndarray, np.ndarray], a_lasts: np.ndarray, b_lasts: np.ndarray) -> str:
        """Groups as ``a1,a2|b1;a3|b2,b3``."""
        # Each group has its tokens of A first, so a token moves by those of the other side before it.
        a_sizes, b_sizes = np.diff(a_lasts, prepend=-1), np.diff(b_lasts, prepend=-1)
        order = np.empty(len(ids[0]) + len(ids[1]), object)
        order[np.arange(len(ids[0])) + np.repeat(b_lasts + 1 - b_sizes, a_sizes)] = self._sides[0].names(ids[0], a_lasts)
        order[np.arange(len(ids[1])) + np.repeat(a_lasts + 1, b_sizes)] = self._sides[1].names(ids[1], b_lasts)
        return "".join(order.tolist())[:-1]


def align(docs: DataFrame, byte_level: str, model: str) -> DataFrame:
    """For each document its groups of tokens, written as ``a1,a2|b1;a3|b2,b3``, and its links:
    pairs of overlapping ids (A's times ``PAIR`` plus B's) and how often it has them."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept(("alignment", byte_level, model), lambda: _Aligner(byte_level, model))
        names = [x.split()[0] for x in ALIGNED.split(", ")[:7]]

        def result(ids: list, texts: list[str]) -> pa.RecordBatch:
            *columns, links = zip(*aligner(texts), strict=True)
            pairs, times = ([x[i] for x in links] for i in (0, 1))
            ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
            each = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(pairs).astype(np.int64)), pa.array(np.concatenate(times).astype(np.int32))],
                names=["pair", "times"],
            )
            counts = [pa.array(c, pa.int64()) for c in columns[:4]]
            lists = pa.ListArray.from_arrays(pa.array(ends), each)
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *counts, pa.array(columns[4]), lists], names=names)

        ids, texts, characters = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                characters += len(texts[-1])
                if characters >= CHARACTERS:
                    yield result(ids, texts)
                    ids, texts, characters = [], [], 0
        if ids:
            yield result(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNED)


def _least_frequent(counts: DataFrame, most: int) -> int:
    """The smallest power of two such that at most ``most`` pairs occur as often as that."""
    powers = counts.groupBy(F.floor(F.log2("count")).cast("int").alias("power")).agg(F.count(F.lit(1)).alias("pairs"))
    pairs = {r.power: r.pairs for r in powers.collect()}
    power = max(pairs, default=0) + 1
    while power and sum(n for p, n in pairs.items() if p >= power - 1) <= most:
        power -= 1
    return 1 << power


def alignment_report(docs: DataFrame, byte_level: str, model: str, frequent: int = FREQUENT) -> DataFrame:
    """For each document its tokens, groups and links, how many links are the most frequent one of
    their id of B, the sum of all links' counts, and a digest of the groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = materialize(
        align(docs, byte_level, model).select(
            F.monotonically_increasing_id().alias("row"), "*", digest.alias("groups_sha256")
        ).drop("groups"),
        "aligned",
    )
    links = aligned.select("row", F.inline("links"))
    counts = materialize(links.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    # One row for each id of B.
    highest = counts.groupBy((F.col("pair") % PAIR).alias("b")).agg(F.max("count").alias("highest"))
    judged = counts.join(highest, F.col("pair") % PAIR == F.col("b")).select(
        "pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best")
    )
    least = _least_frequent(counts, frequent)
    common = F.broadcast(judged.where(F.col("count") >= least))
    rare = links.join(common, "pair", "left_anti").join(judged.where(F.col("count") < least), "pair")
    sums = links.join(common, "pair").unionByName(rare).groupBy("row").agg(
        F.sum(F.col("best") * F.col("times")).alias("n_best"), F.sum(F.col("count") * F.col("times")).alias("count_sum")
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"
    )
