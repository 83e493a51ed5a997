"""Quality rules whose thresholds follow each language and source.

A fixed cutoff (say, at most 2 % symbols) is wrong for some source or language.  Here each
document's measures are summarized in one mergeable quantile sketch per language and source,
and a document is rejected when a measure lies far outside the middle half of its own group:
beyond the quartiles by ``reach`` times their distance, or by a fixed least distance where
the group hardly varies.  A group in which all documents are alike therefore loses none.

A few documents say little about their source.  Each group's quartiles are therefore blended
with those of its language, which counts as ``prior`` more documents, and each language's with
those of the whole collection; all come from the same sketches, merged.

Two base rules hold everywhere: a document needs ten words, and at most a fifth of its words
may lie in repeated five-word windows.
Repetition is judged by that rule alone: stricter limits reject good texts that repeat a phrase.

Null texts count as empty (and fail the base rules); a null language or source is a group of
its own; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.llm.columns import WHITE_SPACE_PATTERN, let, words
from newsrank.session import materialize

SYMBOLS_PATTERN = "[#*$%&|<>]"
WINDOW = 5

#: Measure, whether low values are suspicious too, and the least distance from the quartiles
#: at which a value counts as an outlier.
RULES = (
    ("word_length", True, 2.0),
    ("symbol_share", False, 0.05),
    ("dup_line_share", False, 0.3),
)


def _repeated_words(tokens: Column) -> Column:
    """Words of ``tokens`` that lie in a window found twice or more in the same text."""
    starts = F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - (WINDOW - 1), F.lit(0)))
    windows = F.transform(
        starts, lambda w, i: F.xxhash64(w, *[F.get(tokens, i + F.lit(k)) for k in range(1, WINDOW)])
    )

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            placed,
            lambda p: F.array_sort(
                F.transform(
                    F.filter(
                        p,
                        lambda x, i: F.coalesce(x["h"] == F.get(p, i - 1)["h"], F.lit(False))
                        | F.coalesce(x["h"] == F.get(p, i + 1)["h"], F.lit(False)),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        # A start adds the words up to the next start, five at most.
        added = let(
            repeated,
            lambda r: F.transform(r, lambda p, i: F.least(F.get(r, i + 1) - p, F.lit(WINDOW)).cast("long")),
        )
        total = F.aggregate(added, F.lit(0).cast("long"), lambda a, x: a + x)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total).otherwise(F.lit(0).cast("long"))

    return let(windows, covered)


def measure(docs: DataFrame, carry: Sequence[str], text: str = "text") -> DataFrame:
    """The columns ``carry`` as struct ``row``, with each document's counts in struct ``m``."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n", -1), lambda x: x.rlike(f"[^{WHITE_SPACE_PATTERN[1:]}"))
    split = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
        F.struct("*").alias("doc"),
        words(value).alias("words"),
        lines.alias("lines"),
        F.regexp_count(value, F.lit(SYMBOLS_PATTERN)).cast("long").alias("n_symbols"),
    )
    counts = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    return split.select("row", "doc", counts.alias("m"))


def _bounds(measured: DataFrame, reach: float, prior: int) -> DataFrame:
    """Lowest and highest accepted value of each measure for each (language, source)."""
    names = [name for name, _, _ in RULES]

    own = materialize(
        measured.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(x, F.lit(1000)).alias(x) for x in names]
        ),
        "quality-sketches",
    )
    # Each sketch also counts for its language and for the whole collection.
    none = F.lit(None).cast("string")
    levels = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("level"), lang.alias("lang"), source.alias("source"))
                for i, (lang, source) in enumerate([(F.col("lang"), F.col("source")), (F.col("lang"), none), (none, none)])
            ]
        )
    )
    merged = own.withColumn("key", levels).groupBy("key").agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(x).alias(x) for x in names]
    )
    quartiles = F.array(*[F.kll_sketch_get_quantile_double(x, F.lit(q)) for x in names for q in (0.25, 0.75)])
    known = merged.select("key", F.struct((-F.col("key.level")).alias("order"), "n", quartiles.alias("q")).alias("level"))

    def blend(above: Column, level: Column) -> Column:
        weight = level["n"] / (level["n"] + prior)
        mixed = F.zip_with(above, level["q"], lambda a, q: a + (q - a) * weight)
        return F.when(above.isNull(), level["q"]).otherwise(mixed)

    # Three levels a group, from the whole collection down to the group itself.
    bounds = (
        own.select("lang", "source", levels.alias("key"))
        .join(known, "key")
        .groupBy("lang", "source")
        .agg(F.array_sort(F.collect_list("level")).alias("levels"))
        .select("lang", "source", F.aggregate("levels", F.lit(None).cast("array<double>"), blend).alias("q"))
    )
    accepted = []
    for i, (name, both_ends, distance) in enumerate(RULES):
        low, high = F.get("q", F.lit(2 * i)), F.get("q", F.lit(2 * i + 1))
        margin = F.greatest((high - low) * reach, F.lit(distance))
        accepted += [
            ((low - margin) if both_ends else F.lit(float("-inf"))).alias(f"{name}_low"),
            (high + margin).alias(f"{name}_high"),
        ]
    return materialize(bounds.select("lang", "source", F.struct(*accepted).alias("bounds")), "quality-bounds")


def judge(
    docs: DataFrame,
    carry: Sequence[str],
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    reach: float = 3.0,
    prior: int = 200,
) -> DataFrame:
    """Every document's carried columns (``row``), counts (``m``), ``base_failed`` and ``kept``.

    The texts are read once; only ``carry`` and the counts are stored between the two steps.
    """
    m = F.col("m")
    shares = {
        "word_length": F.try_divide(m["word_chars"], m["n_words"]),
        "symbol_share": F.try_divide(m["n_symbols"], m["word_chars"]),
        "dup_line_share": F.try_divide(m["n_dup_lines"], m["n_lines"]),
    }
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    measured = materialize(
        measure(docs, carry, text).select(
            "row",
            "m",
            F.col("doc")[lang].cast("string").alias("lang"),
            F.col("doc")[source].cast("string").alias("source"),
            failed.alias("base_failed"),
            *[value.alias(name) for name, value in shares.items()],
        ),
        "quality-measures",
    )
    bounds = _bounds(measured.where(~F.col("base_failed")), reach, prior).select(
        F.col("lang").alias("l"), F.col("source").alias("s"), "bounds"
    )
    inside = F.lit(True)
    for name, _, _ in RULES:
        inside &= F.col(name).between(F.col(f"bounds.{name}_low"), F.col(f"bounds.{name}_high"))
    joined = measured.join(
        bounds, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left"
    )
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(False))
    return joined.select("row", "m", "base_failed", kept.alias("kept"))


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged."""
    return judge(docs, docs.columns, **options).where("kept").select("row.*")


def quality_report(docs: DataFrame, **options) -> DataFrame:
    """Each document's counts, whether a base rule failed, and the final verdict."""
    judged = judge(docs, ["doc_id"], **options)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("row.doc_id", *[f"m.{n}" for n in names], "base_failed", "kept")
