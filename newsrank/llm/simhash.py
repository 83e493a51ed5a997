"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Every text gets one fingerprint from the hashes of its word shingles.  Two fingerprints that
differ in at most ``bits`` bits share at least ``8 - bits`` of their 8 bytes, place for place.
The index files each distinct fingerprint under every choice of one byte place fewer than that,
together with the bytes there.  Two fingerprints that share just ``8 - bits`` bytes then meet
``8 - bits`` times, those that share fewer meet once at most.  Meetings are tallied per pair, pairs
below the guaranteed number go, and the others are compared bit by bit.  (Filing by single bytes
would find the same pairs, but 256 values a place leave lists that grow with the collection.)

Equal texts share a fingerprint and are filed once, so a group of copies costs one entry.

Null and empty texts have the fingerprint zero and are linked like any other.  Rows with a null
id take part with the others, but never name a group while it has another id.  Repeated rows
share their group.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from newsrank.operators.components import components
from newsrank.session import materialize

#: Shingle hashes whose bits are counted at a time.
BLOCK = 1 << 16


def _shingle_hashes(text: str | None, length: int) -> np.ndarray:
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    shingles = zip(*(tokens[i:] for i in range(length))) if len(tokens) >= length else [tokens]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    return np.fromiter((digest(join(s), 42) for s in shingles), np.uint64)


def _fingerprint(hashes: np.ndarray) -> np.ndarray:
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        octets = hashes[i : i + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(0, dtype=np.int64)
    return np.packbits(2 * counts > len(hashes)).view(">i8")[0]


def fingerprints(shingle: int) -> Callable[[Column], Column]:
    """A function of a text column: its SimHash over shingles of ``shingle`` words, as a long."""

    @F.arrow_udf(LongType())
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_fingerprint(_shingle_hashes(x.as_py(), shingle)) for x in texts], pa.int64())

    return of


def _links(prints: DataFrame, bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints at most ``bits`` bits apart (6 at most)."""
    guaranteed = 8 - bits
    filed = []
    for n, places in enumerate(combinations(range(8), guaranteed - 1)):
        mask = sum(0xFF << 8 * i for i in places)
        signed = mask - (1 << 64) if mask >> 63 else mask
        filed.append(F.struct(F.lit(n).alias("places"), F.col("print").bitwiseAND(F.lit(signed).cast("long")).alias("bytes")))
    index = prints.select("print", F.explode(F.array(*filed)).alias("k")).select("print", "k.*")
    # Spark takes the index for as small as the fingerprints, which it is many times as large as, and
    # would gather it in the driver to broadcast it. A merge join keeps it spread out.
    a, b = index.withColumnRenamed("print", "a"), index.withColumnRenamed("print", "b").hint("merge")
    tallied = a.join(b, ["places", "bytes"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return tallied.where((F.col("shared") >= guaranteed) & (apart <= bits)).select("a", "b")


def near_duplicates(
    docs: DataFrame, carry: list[str], shingle: int, bits: int, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Each document's carried columns (``row``), ``id``, ``print``, ``component_id`` and ``is_first``.

    The component is the smallest id that links of at most ``bits`` bits lead to.  One row of each
    component is its first, also where rows repeat or have no id.
    """
    stored = materialize(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
            F.col(doc_id).alias("id"),
            fingerprints(shingle)(F.col(text)).alias("print"),
            F.monotonically_increasing_id().alias("n"),
        ),
        "fingerprints",
    )
    place = F.struct(F.col("id").isNull().alias("late"), "id", "n")
    groups = materialize(stored.groupBy("print").agg(F.min(place).alias("first")), "fingerprint-groups")
    linked = components(_links(groups.select("print"), bits))
    rooted = groups.join(linked, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component_first")).withColumnRenamed("root", "r")
    of_print = materialize(
        rooted.join(named, F.col("root") == F.col("r")).select(F.col("print").alias("p"), "component_first"),
        "fingerprint-components",
    )
    return stored.join(of_print, F.col("print") == F.col("p")).select(
        "row",
        "id",
        "print",
        F.col("component_first.id").alias("component_id"),
        (F.col("n") == F.col("component_first.n")).alias("is_first"),
    )


def one_of_each(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """One row of each group of near duplicates in ``docs``: that with the smallest id.

    A row with a null id stays only if no row of its group has one; of equal ids any one row stays.
    """
    grouped = near_duplicates(docs, docs.columns, shingle, bits)
    return grouped.where("is_first").select("row.*")


def near_duplicate_report(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """For each document its fingerprint in hexadecimal and the smallest id of its group."""
    found = near_duplicates(docs, ["doc_id"], shingle, bits)
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.select("row.doc_id", digits.alias("fingerprint"), "component_id")
