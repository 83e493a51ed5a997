"""Token ids stored as Parquet lists that can be read in part.

Documents are written in the order of their ids, one row each: ``doc_id``, ``n_tokens`` and
``ids``.  Ids are dictionary-encoded (about two bytes each, as a vocabulary is small), and small
pages carry an index of their least and greatest ``doc_id``.  A reader of counts never touches
the ids, and a reader of a few documents only touches the pages that hold them.

Null texts have no tokens but the end id; rows with a null id come first; rows that repeat an id
follow each other.  An empty table gives an empty file set that can be read back.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from newsrank.llm.byte_pairs import blocks, encode
from newsrank.operators.sequences import running_within
from newsrank.session import materialize, scratch_path

SCHEMA = "doc_id long, n_tokens long, ids array<int>"


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, row_group_mb: int = 64, page_kb: int = 256
) -> None:
    """Encode ``text`` of every document, add ``end_id``, and write the ids to ``path``."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            ids, ends = encode(tokenizer, batch.column("text"), end_id)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends)), lists], names=["doc_id", "n_tokens", "ids"]
            )

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text")).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(encoded, SCHEMA).write.options(
        **{
            "parquet.block.size": row_group_mb << 20,
            "parquet.page.size": page_kb << 10,
            "parquet.dictionary.page.size": 1 << 20,
            "parquet.enable.dictionary": "true",
        }
    ).parquet(path)


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Stored documents, or those with ids from ``first`` to ``last``; unread columns cost nothing."""
    stored = spark.read.schema(SCHEMA).parquet(path)
    if first is not None:
        stored = stored.where(F.col("doc_id") >= first)
    return stored if last is None else stored.where(F.col("doc_id") <= last)


def with_starts(stored: DataFrame) -> DataFrame:
    """``stored`` (without its ids) and ``start``, the number of ids before each document's."""
    return running_within(stored, [], [F.col("doc_id")], F.col("n_tokens"), "start", inclusive=False)


@F.arrow_udf(LongType())
def _crc32(lists: pa.Array) -> pa.Array:
    """CRC-32 of each list's ids as little-endian 32-bit integers."""
    ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
    ends = lists.offsets.to_numpy()
    return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())


def token_file_report(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write all documents' ids, read them back, and give each one's place, length and checksum."""
    spark = docs.sparkSession
    path = scratch_path(spark, "token-files")
    write_tokens(docs, path, tokenizer, end_id)
    stored = read_tokens(spark, path)
    # The ids are read once; what follows works on a few bytes a document.
    sums = materialize(stored.select("doc_id", "n_tokens", _crc32(F.col("ids")).alias("ids_crc32")), "token-sums")
    return with_starts(sums).select("doc_id", "start", "n_tokens", "ids_crc32")
