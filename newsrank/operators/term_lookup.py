"""Finds corpus terms that are spelled nearly like a given one, or that match a pattern.

Two terms that at most two edits separate become equal once up to two characters are deleted from
each.  Both sides are therefore filed under all their spellings with up to two characters less, and
only terms that share such a spelling are compared by their edit distance.

A pattern with one ``*`` is turned round the star: the end, a mark, and the beginning.  Every term
is filed the same way for each place where a star may stand, cut to the few characters that
patterns fix, so a pattern finds its terms by equality and not by reading the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts the end of a term from its beginning; never part of a term.
MARK = "*"


def _one_less(term: Column) -> Column:
    """All spellings of a term with one character deleted."""
    places = F.when(F.length(term) > 0, F.sequence(F.lit(1), F.length(term))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(term, F.lit(1), i - 1), F.substring(term, i + 1, F.length(term))))


def shortened(term: Column | str, deletions: int = 2) -> Column:
    """A term's spellings with up to ``deletions`` characters deleted, each once."""
    term = F.col(term) if isinstance(term, str) else term
    last = every = F.array(term)
    for _ in range(deletions):
        last = F.array_distinct(F.flatten(F.transform(last, _one_less)))
        every = F.concat(every, last)
    return F.array_distinct(every)


def near_terms(terms: DataFrame, lexicon: DataFrame, distance: int = 2) -> DataFrame:
    """query_term, corpus_term, distance, df for each pair that at most ``distance`` edits separate.

    ``terms`` has a column term, ``lexicon`` term and df.  Null terms find nothing.
    """
    wanted = terms.where(F.col("term").isNotNull()).select(F.col("term").alias("query_term")).distinct()
    left = wanted.select("query_term", F.explode(shortened("query_term", distance)).alias("spelling"))
    right = lexicon.select(F.col("term").alias("corpus_term"), F.explode(shortened("term", distance)).alias("spelling"))
    pairs = left.join(right, "spelling").select("query_term", "corpus_term").distinct()
    apart = pairs.withColumn("distance", F.levenshtein("query_term", "corpus_term")).where(F.col("distance") <= distance)
    return apart.join(lexicon.select(F.col("term").alias("corpus_term"), "df"), "corpus_term").select(
        "query_term", "corpus_term", "distance", "df"
    )


def query_patterns(terms: DataFrame, least: int = 4) -> DataFrame:
    """Three patterns of every term of at least ``least`` characters: its beginning, its end, and both."""
    term, n = F.col("term"), F.length("term")
    last = lambda k: F.substring(term, n - k + 1, F.lit(k))
    made = F.array(
        F.concat(F.substring(term, 1, 3), F.lit(MARK)),
        F.concat(F.lit(MARK), last(3)),
        F.concat(F.substring(term, 1, 2), F.lit(MARK), last(2)),
    )
    return terms.where(n >= least).select(F.explode(made).alias("pattern")).distinct()


def match_patterns(patterns: DataFrame, lexicon: DataFrame) -> DataFrame:
    """pattern, term, df for every term of the lexicon that a pattern covers.

    A pattern holds one ``*`` for any run of characters; the rest stands for itself, and its two
    fixed parts may not overlap in a term.
    """
    parts = F.split("pattern", "\\*", 2)
    keyed = patterns.distinct().select("pattern", parts[0].alias("head"), parts[1].alias("tail")).withColumn(
        "shape", F.struct(F.length("head").alias("head"), F.length("tail").alias("tail"))
    )
    # The lengths that patterns fix: a few pairs, whatever the number of patterns.
    shapes = keyed.select("shape").distinct()
    fitting = lexicon.select("term", "df").join(
        F.broadcast(shapes), F.length("term") >= F.col("shape.head") + F.col("shape.tail")
    )
    turned = fitting.select(
        "term", "df", "shape",
        F.substring("term", F.lit(1), F.col("shape.head")).alias("head"),
        F.expr("right(term, shape.tail)").alias("tail"),
    )
    return keyed.join(turned, ["shape", "head", "tail"]).select("pattern", "term", "df")
