"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept; its result is stored as Parquet and
read again, so a lost executor never sends the work back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsrank.llm.jobs import tokenizer_file
from newsrank.llm.line_dedup import without_repeated_passages
from newsrank.llm.packing import pack
from newsrank.llm.quality import keep_good
from newsrank.llm.simhash import one_of_each
from newsrank.llm.substring_dedup import without_repeated_spans
from newsrank.session import materialize
from newsrank.sources.tables import Tables


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that an earlier document has too."""
    return without_repeated_passages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return one_of_each(docs, shingle=3, bits=2)


def substring_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    return without_repeated_spans(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("substring dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed pieces."""
    docs = Tables(spark, folder).read("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
