"""Packs documents into training sequences of a fixed length by the sum-of-squares rule.

A document goes where it makes the sum, over all gap sizes, of the squared number of open
sequences with that gap smallest.  This keeps gaps of all sizes in stock, so later documents
find one that they fill exactly.  Documents longer than a sequence are cut into full ones, and
the rest, their first piece, is packed with the others.

Pieces are dealt evenly to groups of about ``GROUP`` that are packed side by side, so neither
memory nor time of a task grows with the input; each group leaves a few sequences part empty.
Within a group pieces are taken in a fixed order, so a repeated task gives the same sequences.

Null texts hold the end id alone.  Null or repeated ids are packed like others.  An empty table
gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from newsrank.llm.byte_pairs import blocks, encode
from newsrank.session import materialize

GROUP = 1 << 16
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its place there, packing items in the order given."""
    # Twice the number of open bins by gap; a gap of zero closes a bin and costs nothing.
    count = np.zeros(capacity + 1, np.int64)
    count[0] = -1
    open_bins: list[list[int]] = [[] for _ in range(capacity)]
    bins, places, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    never = np.iinfo(np.int64).max
    for i, size in enumerate(lengths.tolist()):
        new = count[capacity - size] + 2
        gap = capacity
        if size < capacity:
            there = count[size:capacity]
            change = np.where(there > 0, count[: capacity - size] - there + 2, never)
            best = int(change.argmin())
            if change[best] < new:
                gap = best + size
        if gap == capacity:
            chosen, opened = opened, opened + 1
        else:
            chosen = open_bins[gap].pop()
            count[gap] -= 2
        if gap > size:
            open_bins[gap - size].append(chosen)
            count[gap - size] += 2
        bins[i], places[i] = chosen, capacity - gap
    return bins, places


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids with ``end_id``, cut into pieces of at most ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            ids, ends = encode(tokenizer, batch.column("text"), end_id)
            rows = []
            for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), ends.tolist(), ends[1:].tolist(), strict=False):
                n = last - first
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [
                    (doc_id, i, a, b - a, zlib.crc32(ids[first + a : first + b]))
                    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))
                ]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """One row per piece: its document, span, checksum, sequence and place in the sequence."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled = [b for b in batches if len(b)]
        if filled:
            group = pd.concat(filled).sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
            bins, places = sum_of_squares(group["length"].to_numpy(), capacity)
            yield group.assign(sequence_id=(TaskContext.get().partitionId() << 32) + bins, offset=places)

    stored = materialize(pieces(docs, tokenizer, end_id, capacity), "pieces")
    groups = -(-stored.count() // GROUP) or 1
    return stored.repartition(groups).mapInPandas(packed, f"{PIECES}, sequence_id long, offset long")
