"""Inverted-index tables: postings, lexicon and corpus statistics.

Postings are counted batch by batch where the documents lie, so no token is shuffled.  The
lexicon sums them per term with a partial aggregate before the shuffle, so a term held by a
third of all documents costs one row per map task, not one per posting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Documents whose terms are counted at a time.
DOCS_AT_ONCE = 1 << 10


def term_positions(terms: Column | str) -> Column:
    """Each distinct term of a list with its positions from 1: ``array<struct<term, positions>>``.

    The list is sorted once and cut where the term changes, so a document is worked on in its own
    row and no token is shuffled.
    """
    terms = F.col(terms) if isinstance(terms, str) else terms
    placed = F.sort_array(F.transform(terms, lambda t, i: F.struct(t.alias("term"), (i + 1).alias("pos"))))

    def starts(names: Column) -> Column:
        every = F.when(F.size(names) > 0, F.sequence(F.lit(1), F.size(names))).otherwise(F.array().cast("array<int>"))
        return F.filter(every, lambda i: (i == 1) | (F.get(names, i - 1) != F.get(names, i - 2)))

    def cut(found: Column) -> Column:
        names, places, begin = found["names"], found["places"], found["starts"]
        end = F.slice(F.concat(F.slice(begin, 2, F.size(begin)), F.array(F.size(names) + 1)), 1, F.size(begin))
        return F.zip_with(
            begin, end, lambda a, b: F.struct(F.get(names, a - 1).alias("term"), F.slice(places, a, b - a).alias("positions"))
        )

    # What is used for every item is first put into a list of one, so that it is computed once.
    once = F.transform(F.array(placed), lambda p: F.struct(p["term"].alias("names"), p["pos"].alias("places")))
    with_starts = F.transform(once, lambda x: F.struct(x["names"].alias("names"), x["places"].alias("places"), starts(x["names"]).alias("starts")))
    return F.get(F.transform(with_starts, cut), F.lit(0))


def positional_postings(docs: DataFrame) -> DataFrame:
    """doc_id, term, positions (ascending, from 1) for each term a document holds."""
    return docs.select("doc_id", F.inline(term_positions("terms"))).select("doc_id", "term", "positions")


def term_frequencies(docs: DataFrame) -> DataFrame:
    """doc_id, term, tf, doc_length for each term a document holds."""
    docs = docs.select("doc_id", "terms", "doc_length")
    held = StructType([docs.schema["doc_id"], StructField("term", StringType()), StructField("tf", LongType()), docs.schema["doc_length"]])
    return docs.mapInArrow(_counted_terms, held)


def _counted_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each document of a batch holds each of its terms."""
    for batch in batches:
        for start in range(0, batch.num_rows, DOCS_AT_ONCE):
            some = batch.slice(start, DOCS_AT_ONCE)
            terms = pc.list_flatten(some["terms"]).dictionary_encode()
            of_doc = pc.list_parent_indices(some["terms"]).to_numpy(zero_copy_only=False).astype(np.int64)
            n = max(1, len(terms.dictionary))
            pairs, tf = np.unique(of_doc * n + terms.indices.to_numpy(zero_copy_only=False), return_counts=True)
            docs, term = pa.array(pairs // n), pa.array(pairs % n)
            yield pa.RecordBatch.from_arrays(
                [some["doc_id"].take(docs), terms.dictionary.take(term), pa.array(tf, pa.int64()), some["doc_length"].take(docs)],
                ["doc_id", "term", "tf", "doc_length"],
            )


def ordered_by_term(postings: DataFrame) -> DataFrame:
    """Postings in the order of their terms, as they are stored: each file and row group then holds a
    narrow range of terms, and readers of few terms skip the rest."""
    return postings.repartitionByRange("term", "doc_id").sortWithinPartitions("term", "doc_id")


def in_term_ranges(terms: DataFrame, most: int = 32) -> Column:
    """True for a ``term`` that may be one of ``terms``: a condition of at most ``most`` ranges, which
    Parquet readers check against whole row groups."""
    # Terms are ASCII letters and digits, so there are at most 36 + 36² beginnings.
    begun = terms.groupBy(F.substring("term", 1, 2).alias("begin")).agg(F.min("term").alias("low"), F.max("term").alias("high"))
    found = sorted((r.low, r.high) for r in begun.collect())
    step = -(-len(found) // most) or 1
    ranges = [(found[i][0], found[min(i + step, len(found)) - 1][1]) for i in range(0, len(found), step)]
    return reduce(or_, [F.col("term").between(low, high) for low, high in ranges], F.lit(False))


def collection_frequencies(postings: DataFrame) -> DataFrame:
    """term, cf: total occurrences of each term over the corpus."""
    return postings.groupBy("term").agg(F.sum("tf").cast("long").alias("cf"))


def lexicon(postings: DataFrame) -> DataFrame:
    """term, cf, df: collection frequency and document frequency of each term."""
    return postings.groupBy("term").agg(
        F.sum("tf").cast("long").alias("cf"), F.count(F.lit(1)).alias("df")
    )


def document_frequencies(postings: DataFrame) -> DataFrame:
    """term, df, cf."""
    return lexicon(postings).select("term", "df", "cf")


def corpus_stats(docs: DataFrame) -> DataFrame:
    """One row: n_docs, total_terms, avg_doc_length_truncated, avg_doc_length; none when empty."""
    agg = docs.agg(
        F.count(F.lit(1)).alias("n_docs"), F.coalesce(F.sum("doc_length"), F.lit(0)).cast("long").alias("total_terms")
    ).where(F.col("n_docs") > 0)
    return agg.select(
        "n_docs",
        "total_terms",
        F.call_function("div", F.col("total_terms"), F.col("n_docs")).alias("avg_doc_length_truncated"),
        (F.col("total_terms") / F.col("n_docs")).alias("avg_doc_length"),
    )


@dataclass(frozen=True)
class CorpusStats:
    """The corpus scalars of the ranking model, fetched once per run."""

    n_docs: int
    total_terms: int

    @classmethod
    def of(cls, stats: DataFrame) -> "CorpusStats | None":
        """Read the one-row statistics table; ``None`` for an empty corpus."""
        row = stats.select("n_docs", "total_terms").first()
        if row is None or not row.n_docs:
            return None
        return cls(int(row.n_docs), int(row.total_terms))
