"""Packs documents into training sequences of nearly equal cost, without padding.

A document of ``n`` tokens costs ``n + n² / (6 * width)`` token steps: the layers' matrix products
grow with its length, attention with the square of it (``width`` is the model's).  Documents are
taken from the longest to the shortest, and each goes to the cheapest sequence that has room for it.
One that fits nowhere is cut to fill the sequence with the most room, and its rest waits its turn.

Documents are packed in blocks of a few million tokens, as they are read, so nothing is shuffled and
a lost task repeats its own blocks only.  The tokens that don't fill a whole sequence go into
shorter ones whose lengths are powers of two, which need no padding either.  Sequences of one block
belong into the same training steps, as they are balanced with each other.

Null texts hold the end id alone.  Null or repeated ids are packed like others, equal lengths in the
order they are read.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.llm.byte_pairs import blocks, encode

#: Tokens that are packed together.
BLOCK = 1 << 22

PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"


def cost(tokens: np.ndarray | int, width: int) -> np.ndarray | float:
    """Steps of the layers' matrix products and of attention, in those that one token takes alone."""
    return tokens + tokens * tokens / (6 * width)


def balanced(lengths: list[int], capacity: int, width: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pieces as (item, start, length, sequence, offset), and the number of sequences.

    Every sequence ends up full: all hold ``capacity`` tokens but the last few, which hold powers
    of two.
    """
    full, rest = divmod(sum(lengths), capacity)
    sizes = np.array([capacity] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], np.int64)
    room, costs = sizes.copy(), np.zeros(len(sizes))
    waiting = [(-n, i, 0) for i, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    pieces = []
    while waiting:
        left, item, start = heapq.heappop(waiting)
        left = -left
        chosen = int(np.where(room >= left, costs, np.inf).argmin())
        if room[chosen] < left:
            chosen = int(room.argmax())
        length = min(left, int(room[chosen]))
        pieces.append((item, start, length, chosen, int(sizes[chosen] - room[chosen])))
        room[chosen] -= length
        costs[chosen] += cost(length, width)
        if length < left:
            heapq.heappush(waiting, (length - left, item, start + length))
    return pieces, len(sizes)


def pack_balanced(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, width: int = 768) -> DataFrame:
    """One row per piece: its document and start there, the document's tokens, its sequence and
    place in it, its cost, and its ids as little-endian 32-bit integers."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        names, texts, tokens = [], [], 0

        def block() -> pa.RecordBatch:
            nonlocal first
            pieces, sequences = balanced([len(x) for x in texts], capacity, width)
            item, start, length, sequence, offset = np.array(pieces, np.int64).reshape(-1, 5).T
            columns = [
                pa.array([names[i] for i in item], pa.int64()),
                pa.array(start),
                pa.array([len(texts[i]) for i in item], pa.int64()),
                pa.array(first + sequence),
                pa.array(offset),
                pa.array(cost(length, width)),
                pa.array([texts[i][a : a + n].tobytes() for i, a, n in zip(item, start, length)], pa.binary()),
            ]
            first += sequences
            return pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in PIECES.split(", ")])

        for batch in blocks(batches):
            ids, ends = encode(tokenizer, batch.column("text"), end_id)
            names += batch.column("doc_id").to_pylist()
            texts += [ids[a:b] for a, b in zip(ends, ends[1:])]
            tokens += len(ids)
            if tokens >= BLOCK:
                yield block()
                names, texts, tokens = [], [], 0
        if texts:
            yield block()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECES)


def balanced_packing_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece with its length and the CRC-32 of its ids instead of the ids."""
    return pack_balanced(docs, tokenizer).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )
