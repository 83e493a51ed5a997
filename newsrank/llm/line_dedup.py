"""Removes multi-line passages that an earlier document already has.

The shortest passage is a pair: a written line, the next written line, and any blank lines
between them.  Every longer passage is a chain of pairs, so a line goes exactly if it lies in a
pair that occurs before, whatever stands around it.  What counts as before is the smallest
``doc_id``, then the place in the text; a pair that overlaps its own first occurrence stays.

Only one narrow row per pair is grouped, with a partial count in each task; texts never travel.
Pairs are compared by 128 bits of their SHA-256.  Null texts have no lines; single lines never
count as a repeated passage, and blank lines go only from between removed lines; rows with a null
id count as coming last and lose repeated passages as well.
Rows that repeat another row's id and text share its place, and so what is removed from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.llm.columns import WHITE_SPACE_PATTERN, let
from newsrank.session import materialize


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _pairs(text: Column) -> Column:
    """Each written line but the last with the next one: places ``i`` and ``j``, and ``digest``."""

    def digest(lines: Column, i: Column, j: Column) -> Column:
        return F.substring(F.unhex(F.sha2(F.array_join(F.slice(lines, i + 1, j - i + 1), "\n"), 256)), 1, 16)

    def paired(lines: Column) -> Column:
        places = F.filter(
            F.sequence(F.lit(0), F.size(lines) - 1),
            lambda i: F.get(lines, i).rlike(f"[^{WHITE_SPACE_PATTERN[1:]}"),
        )
        return let(
            places,
            lambda p: F.transform(
                F.slice(p, F.lit(1), F.greatest(F.size(p) - 1, F.lit(0))),
                lambda i, k: let(
                    F.get(p, k + 1), lambda j: F.struct(i.alias("i"), j.alias("j"), digest(lines, i, j).alias("digest"))
                ),
            ),
        )

    return let(_lines(text), paired)


def _without(text: Column, removed: Column) -> Column:
    """The lines of a text but those from ``i`` to ``j`` of each removed pair."""
    gone = F.flatten(F.transform(removed, lambda r: F.sequence(r["i"], r["j"])))
    return let(
        _lines(text),
        lambda lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)
        ),
    )


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the columns ``row`` beside it:

    ``row`` (all columns of ``docs``), ``kept_text``, ``n_lines`` and ``n_removed`` (lines).
    """
    at = F.struct(
        F.col(doc_id).isNull().alias("late"), F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("n")
    )
    rows = docs.select(F.struct("*").alias("row"), at.alias("at"))
    pairs = rows.select("at", F.explode(_pairs(F.col(f"row.{text}"))).alias("pair")).select(
        "pair.digest", F.struct("at", "pair.i", "pair.j").alias("place")
    )
    repeated = materialize(
        pairs.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
        .where("n > 1")
        .select(F.col("digest").alias("repeated"), "first"),
        "line-repeats",
    )
    later = (F.col("place.at") != F.col("first.at")) | (F.col("place.i") > F.col("first.j"))
    removed = materialize(
        pairs.join(repeated.hint("merge"), F.col("digest") == F.col("repeated"))
        .where(later)
        .groupBy(F.col("place.at").alias("removed_at"))
        .agg(F.collect_set(F.struct("place.i", "place.j")).alias("removed")),
        "line-removals",
    )
    joined = rows.join(removed.hint("merge"), F.col("at") == F.col("removed_at"), "left").select("row", "removed")
    cut = joined.select(
        "row",
        F.size(_lines(F.col(f"row.{text}"))).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNotNull(), _without(F.col(f"row.{text}"), F.col("removed"))).alias("left"),
    )
    return cut.select(
        "row",
        F.when(F.col("left").isNull(), F.col(f"row.{text}")).otherwise(F.array_join("left", "\n")).alias("kept_text"),
        "n_lines",
        F.when(F.col("left").isNull(), 0).otherwise(F.col("n_lines") - F.size("left")).cast("long").alias("n_removed"),
    )


def without_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with its own columns, repeated passages cut from ``text``."""
    cut = remove_repeated_passages(docs, text, doc_id)
    return cut.select(*[F.col("kept_text" if c == text else f"row.`{c}`").alias(c) for c in docs.columns])


def line_dedup_report(docs: DataFrame) -> DataFrame:
    """For each document its lines, how many were removed and the SHA-256 of the text left."""
    cut = remove_repeated_passages(docs.select("doc_id", "text"))
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256)
    return cut.select("row.doc_id", "n_lines", "n_removed", digest.alias("kept_sha256"))
