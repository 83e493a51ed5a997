"""Removes long word passages that an earlier document already has.

A window is ``WINDOW`` words in a row.  A word goes if some window over it also starts in a
document with a smaller id.  Almost every word starts a window, so windows are handled in runs:
the smallest hash of ``GRAM`` words inside a window is its anchor, neighbouring windows mostly
share one, and equal windows always have equal anchors at the same place inside them.

1. Each task counts its anchors in a count-min sketch; the merged sketch never counts too low.
2. A second pass drops runs whose anchor is estimated to occur once.  None of their windows can
   repeat, so nothing is lost; a sketch too small for the data only lets more runs through.
3. The remaining runs are grouped exactly.  A run equal to one in an earlier document goes whole.
   Where different runs share an anchor (a passage begins or ends there), the windows of one
   copy of each run are compared one by one.

The sketch has a fixed size, so it can be handed to every task; everything else is grouped and
joined by Spark.  Runs and windows are compared by 128 or more bits of hashes of their words.

Null and empty texts have no words.  Texts shorter than a window stay whole.  Passages repeated
only inside one document or among rows that share one id stay, as do rows with a null id (which
count as no document).  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from newsrank.llm.columns import words
from newsrank.session import Scratch, materialize

WINDOW, GRAM = 50, 8
#: The sketch: rows, and cells in each as a power of two.  A cell counts 0, 1 or "more".
SKETCH_ROWS, SKETCH_BITS = 3, 24
#: Cells that are merged together, and sketches that one task merges at first.
BLOCK, FAN_IN = 1 << 20, 1024
#: Words whose windows a task looks at together.
WORDS = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15)
_ROW_FACTORS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)

RUN = "anchor long, first_window long, last_window long, n int, id long, text_hash long, start int, windows array<long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _joined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    """Hashes of spans from those of their first words and of the ``shift`` words after them."""
    factor = np.uint64(pow(int(_BASE), shift, 1 << 64))
    n = max(min(len(left), len(right) - shift), 0)
    return left[:n] * factor + right[shift : shift + n]


def _runs(lists: pa.ListArray) -> dict[str, np.ndarray]:
    """The runs of windows in lists of word hashes: row, start, n, anchor, and window hashes."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    h = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    span = {1: h}
    for k in (1, 2, 4, 8, 16):
        span[2 * k] = _joined(span[k], span[k], k)
    window = _mixed(_joined(_joined(span[32], span[16], 32), span[2], 48))
    grams = _mixed(span[GRAM])
    # Place of the smallest of the window's grams, the leftmost if equal.
    least, size, reach = np.arange(len(grams)), 1, WINDOW - GRAM + 1
    while size < reach:
        step = min(size, reach - size)
        a, b = least[: max(len(least) - step, 0)], least[step:]
        least = np.where(grams[b] < grams[a], b, a)
        size += step
    rows = np.repeat(np.arange(len(lists)), np.diff(offsets))[: len(window)]
    valid = np.flatnonzero(np.arange(len(window)) + WINDOW <= offsets[rows + 1])
    place, row = least[valid], rows[valid]
    begins = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])][: len(valid)])
    n = np.diff(np.r_[begins, len(valid)])
    return {
        "row": row[begins],
        "start": valid[begins] - offsets[row[begins]],
        "n": n,
        "anchor": grams[place[begins]],
        "window": window,
        "at": valid[begins],
    }


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``WORDS`` words, which bounds the memory for their hashes."""
    for batch in batches:
        ends = batch.column("hashes").offsets.to_numpy().astype(np.int64)
        block = (ends[1:] - ends[0]) // WORDS
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(a, b - a)


def _cells(anchors: np.ndarray) -> np.ndarray:
    rows = (anchors[:, None] * _ROW_FACTORS) >> np.uint64(64 - SKETCH_BITS)
    return rows.astype(np.int64) + (np.arange(SKETCH_ROWS) << SKETCH_BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's sketch, as packed bits for "once or more" and "twice or more" in blocks."""
    # The first bit of a cell means once or more, the second twice or more.
    seen = np.zeros(SKETCH_ROWS << SKETCH_BITS, np.uint8)
    for batch in _slices(batches):
        cells = np.sort(_cells(_runs(batch.column("hashes"))["anchor"]), axis=None)
        again = np.r_[cells[1:][cells[1:] == cells[:-1]], cells[seen[cells] > 0]]
        seen[cells] |= 1
        seen[again] |= 2
    part = TaskContext.get().partitionId()
    for i in range(0, len(seen), BLOCK):
        packed = [zlib.compress(np.packbits(seen[i : i + BLOCK] & bit).tobytes(), 1) for bit in (1, 2)]
        yield pa.RecordBatch.from_pydict(
            {"block": pa.array([i // BLOCK], pa.int32()), "part": pa.array([part], pa.int32()), "once": [packed[0]], "twice": [packed[1]]}
        )


def _merge(sketches: pd.DataFrame) -> pd.DataFrame:
    once = twice = np.zeros(BLOCK // 8, np.uint8)
    for a, b in zip(sketches["once"], sketches["twice"], strict=True):
        a, b = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (a, b))
        once, twice = once | a, twice | b | (once & a)
    packed = [zlib.compress(x.tobytes(), 1) for x in (once, twice)]
    return pd.DataFrame({"block": sketches["block"][:1], "part": sketches["part"][:1] // FAN_IN, "once": packed[:1], "twice": packed[1:]})


def _sketch(hashed: DataFrame) -> np.ndarray:
    """Packed bits of the cells that count more than one anchor (6 MB, whatever the input)."""
    schema = "block int, part int, once binary, twice binary"
    own = hashed.select("hashes").mapInArrow(_count, schema)
    some = own.groupBy("block", F.floor(F.col("part") / FAN_IN)).applyInPandas(_merge, schema)
    blocks = some.groupBy("block").applyInPandas(_merge, schema).select("block", "twice").collect()
    cells = np.zeros(SKETCH_ROWS << SKETCH_BITS >> 3, np.uint8)
    for b in blocks:
        cells[b.block * BLOCK // 8 : (b.block + 1) * BLOCK // 8] = np.frombuffer(zlib.decompress(b.twice), np.uint8)
    return cells


def _candidates(sketch: Broadcast):
    """A function from word hashes to the runs whose anchor may occur more than once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            runs = _runs(batch.column("hashes"))
            cells = _cells(runs["anchor"])
            repeated = ((sketch.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1).all(1)
            row, start, n, anchor, at = (runs[k][repeated] for k in ("row", "start", "n", "anchor", "at"))
            ends = np.cumsum(n)
            each = np.repeat(at - (ends - n), n) + np.arange(ends[-1] if len(n) else 0)
            windows = runs["window"].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor.view(np.int64)),
                    pa.array(windows[at]),
                    pa.array(windows[at + n - 1]),
                    pa.array(n.astype(np.int32)),
                    batch.column("id").take(pa.array(row)),
                    batch.column("text_hash").take(pa.array(row)),
                    pa.array(start.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(windows[each])),
                ],
                names=["anchor", "first_window", "last_window", "n", "id", "text_hash", "start", "windows"],
            )

    return find


def repeated_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(id, text_hash, start, length)``: spans of words of each text that earlier documents have too."""
    numbered = docs.where(F.col(doc_id).isNotNull())
    hashed = numbered.select(
        F.col(doc_id).alias("id"),
        F.xxhash64(F.col(text)).alias("text_hash"),
        F.transform(words(F.col(text)), lambda w: F.xxhash64(w)).alias("hashes"),
    )
    spark = docs.sparkSession
    sketch = spark.sparkContext.broadcast(_sketch(hashed))
    with Scratch(spark) as scratch:
        runs = scratch.table(hashed.mapInArrow(_candidates(sketch), RUN), "runs")
        return materialize(_spans(runs, scratch), "spans")


def _spans(runs: DataFrame, scratch: Scratch) -> DataFrame:
    # Windows overlap, so a run's content is known by its first and last window and their distance.
    content = ["anchor", "first_window", "last_window", "n"]
    firsts = scratch.table(runs.groupBy(*content).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("times")), "run-contents")
    copies = runs.join(firsts.where("times > 1"), content).where("id > first")
    whole = copies.select("id", "text_hash", "start", (F.col("n") + (WINDOW - 1)).alias("length"))

    # Contents that share an anchor are found in the small table of contents.  Runs carry their windows,
    # so they are matched last, by their whole content, and no anchor gathers many.
    shared = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1").select("anchor")
    mixed = firsts.join(shared, "anchor", "left_semi").drop("times")
    one_each = runs.join(mixed, content).where("id = first")
    windows = scratch.table(
        one_each.select("anchor", "id", "text_hash", "start", F.posexplode("windows").alias("i", "window")).select(
            "anchor", "window", "id", "text_hash", (F.col("start") + F.col("i")).alias("start")
        ),
        "windows",
    )
    earliest = windows.groupBy("anchor", "window").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    later = windows.join(earliest.where("first < last"), ["anchor", "window"]).where("id > first")
    return whole.unionByName(later.select("id", "text_hash", "start", F.lit(WINDOW).alias("length")))


@F.arrow_udf(StructType().add("kept", StringType()).add("n_words", LongType()).add("n_removed", LongType()))
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, marked in zip(texts, spans, strict=True):
        tokens = (text.as_py() or "").encode().split()
        n = len(tokens)
        if marked.is_valid:
            change = np.zeros(n + 1, np.int64)
            start, length = (marked.values.field(i).to_numpy() for i in (0, 1))
            np.add.at(change, start, 1)
            np.add.at(change, start + length, -1)
            tokens = [tokens[i] for i in np.flatnonzero(np.cumsum(change[:n]) == 0)]
        out.append((b" ".join(tokens).decode(), n, n - len(tokens)))
    kept, n_words, n_removed = zip(*out) if out else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
        names=["kept", "n_words", "n_removed"],
    )


def remove_repeated_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """All columns of ``docs`` as ``row``, and ``cut``: the words left (joined by single spaces),
    the number of words and the number removed."""
    spans = repeated_spans(docs, text, doc_id).groupBy("id", "text_hash").agg(
        F.collect_set(F.struct("start", "length")).alias("spans")
    )
    rows = docs.select(F.struct("*").alias("row"))
    same = (F.col(f"row.{doc_id}") == F.col("id")) & (F.xxhash64(F.col(f"row.{text}")) == F.col("text_hash"))
    joined = rows.join(spans, same, "left")
    return joined.select("row", "spans", _cut(F.col(f"row.{text}"), F.col("spans")).alias("cut"))


def without_repeated_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with its own columns, repeated spans cut from ``text``; other texts stay as they are."""
    cut = remove_repeated_spans(docs, text, doc_id)
    changed = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept")).otherwise(F.col(f"row.{text}"))
    return cut.select(*[(changed if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def substring_dedup_report(docs: DataFrame) -> DataFrame:
    """For each document its words, how many were removed, and the SHA-256 of those kept."""
    cut = remove_repeated_spans(docs.select("doc_id", "text"))
    return cut.select("row.doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256"))
