"""Short codes for vectors: each of their parts is replaced by the nearest entry of a codebook.

Codebooks start as the parts of the vectors with the smallest ids.  Every round assigns all parts
to their nearest entry and moves each entry to the mean of its parts.

Nearest entries are found with bitmasks.  For every coordinate the entries are sorted, and a prefix
mask says which of them come before each place in that order.  Two binary searches give the range of
places within a radius, the difference of their masks the entries in it, and the AND over all
coordinates the entries in the cube around a part.  If the nearest of these lies within the radius,
no other entry can be nearer; if not, the radius is doubled.

All arithmetic is on whole numbers, so results don't depend on the order of rows.  Components are
scaled and rounded down; beyond ±2^24 after that they count as ±2^24.  Vectors that are null or hold
null or non-finite components are left out.  Vectors count as filled up with zeros to the longest
one, and that to a multiple of the parts.  Of equally near entries the first is taken.  Rows without
an id come last where the smallest ids are wanted, repeated ids in the order of their vectors.  An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.llm.columns import is_finite_vector
from newsrank.session import materialize

LARGEST = float(1 << 24)
#: Vectors that a task looks at together.
ROWS = 2048


class Codebook:
    """The entries for one part of the vectors, and masks that find the nearest one."""

    def __init__(self, entries: np.ndarray):
        k, width = entries.shape
        self.entries = entries
        order = entries.argsort(axis=0, kind="stable")
        self._sorted = np.take_along_axis(entries, order, axis=0)
        # self._before[j, i]: the first i entries in the order of coordinate j, one bit each.
        self._before = np.zeros((width, k + 1, -(-k // 64)), np.uint64)
        for j in range(width):
            self._before[j, np.arange(1, k + 1), order[:, j] // 64] = np.uint64(1) << (order[:, j] % 64).astype(np.uint64)
        np.bitwise_or.accumulate(self._before, axis=1, out=self._before)
        # Half the usual distance between entries, as a first guess of how near the nearest one is.
        apart = np.sqrt(((entries[1:] - entries[:-1]).astype(float) ** 2).sum(1))
        self._radius = max(1.0, float(np.median(apart)) / 2) if k > 1 else 1.0

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each part, which entries differ by at most its ``radius`` in every coordinate."""
        found = np.full((len(parts), self._before.shape[2]), ~np.uint64(0))
        for j, (before, values) in enumerate(zip(self._before, self._sorted.T)):
            low = np.searchsorted(values, parts[:, j] - radius, "left")
            high = np.searchsorted(values, parts[:, j] + radius, "right")
            found &= before[high] ^ before[low]
        bits = np.unpackbits(found.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return bits[:, : len(self.entries)].astype(bool)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each part's nearest entry, and its squared distance."""
        index, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        left, radius = np.arange(len(parts)), np.full(len(parts), self._radius)
        while len(left):
            row, entry = self.within(parts[left], radius).nonzero()
            squares = np.full((len(left), len(self.entries)), np.iinfo(np.int64).max)
            away = parts[left[row]] - self.entries[entry]
            squares[row, entry] = np.einsum("ij,ij->i", away, away)
            best = squares.argmin(1)
            least = squares[np.arange(len(left)), best]
            sure = least <= radius**2
            index[left[sure]], distance[left[sure]] = best[sure], least[sure]
            left, radius = left[~sure], 2 * radius[~sure]
        return index, distance


def _parts(lists: pa.ListArray, width: int, parts: int) -> np.ndarray:
    """Vectors as an array of (part, row, coordinate)."""
    table = np.zeros((len(lists), width), np.int64)
    ends = lists.offsets.to_numpy()
    lengths = np.diff(ends)
    table[np.arange(width) < lengths[:, None]] = lists.values.to_numpy()[ends[0] : ends[-1]]
    return table.reshape(len(lists), parts, -1).swapaxes(0, 1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), ROWS):
            yield batch.slice(i, ROWS)


def _moved(vectors: DataFrame, books: np.ndarray, width: int) -> np.ndarray:
    """The codebooks after one round: every entry at the mean of its parts, rounded down."""
    parts, k, size = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Codebook(b) for b in books]
        total, times = np.zeros_like(books), np.zeros((parts, k), np.int64)
        for batch in _slices(batches):
            for p, values in enumerate(_parts(batch.column("v"), width, parts)):
                index = own[p].nearest(values)[0]
                np.add.at(total[p], index, values)
                times[p] += np.bincount(index, minlength=k)
        part, entry = times.nonzero()
        place = np.arange(size)
        columns = [np.repeat(part, size), np.repeat(entry, size), np.tile(place, len(part)), np.repeat(times[part, entry], size)]
        columns.append(total[part, entry].ravel())
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "entry", "place", "times", "total"])

    added = vectors.select("v").mapInArrow(sums, "part long, entry long, place long, times long, total long")
    # One row per number of the codebooks, whatever the number of vectors.
    merged = added.groupBy("part", "entry", "place").agg(F.sum("times").alias("times"), F.sum("total").alias("total"))
    moved = books.copy()
    for r in merged.collect():
        moved[r.part, r.entry, r.place] = r.total // r.times
    return moved


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray | None:
    """Codebooks of ``vectors`` (``id``, and ``v`` of whole numbers) as an array of (part, entry,
    coordinate); none for an empty table."""
    longest = vectors.agg(F.max(F.size("v"))).first()[0]
    if longest is None:
        return None
    width = max(-(-longest // parts), 1) * parts
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).select("v").toArrow()
    books = np.ascontiguousarray(_parts(first.column("v").combine_chunks(), width, parts))
    for _ in range(rounds):
        books = _moved(vectors, books, width)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, one byte per part, and ``error``, its squared distance to what
    the code stands for, instead of ``v``."""
    parts, _, size = books.shape
    kept = [c for c in vectors.columns if c != "v"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Codebook(b) for b in books]
        for batch in _slices(batches):
            found = [book.nearest(x) for book, x in zip(own, _parts(batch.column("v"), parts * size, parts))]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            columns = [*map(batch.column, kept), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(e for _, e in found))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "code", "error"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.drop("v").schema), "code binary, error long"])
    return vectors.select(*kept, "v").mapInArrow(coded, schema)


def vector_code_report(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Each vector's code in hexadecimal and its error, the error of all vectors with its label, and
    a digest of the codebooks."""
    scaled = F.transform(
        "embedding",
        lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("long"),
    )
    usable = embeddings.where(is_finite_vector(F.col("embedding")))
    vectors = materialize(usable.select(F.col("vec_id").alias("id"), "label", scaled.alias("v")), "vectors")
    books = learn_codebooks(vectors)
    if books is None:
        books = np.zeros((4, 1, 1), np.int64)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = materialize(encode_vectors(vectors, books), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("own"))).select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
