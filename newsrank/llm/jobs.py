"""One job per text operator, each over the tables in a folder.

Tokenizer files are looked up in ``tokenizers``, by default the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from newsrank.llm.balanced_packing import balanced_packing_report
from newsrank.llm.line_dedup import line_dedup_report
from newsrank.llm.packing import pack
from newsrank.llm.quality import quality_report
from newsrank.llm.sentence_pieces import sentence_piece_report
from newsrank.llm.sharding import sharding_report
from newsrank.llm.simhash import near_duplicate_report
from newsrank.llm.substring_dedup import substring_dedup_report
from newsrank.llm.token_alignment import alignment_report
from newsrank.llm.token_counts import token_count_report
from newsrank.llm.token_files import token_file_report
from newsrank.llm.vector_codes import vector_code_report
from newsrank.llm.vector_search import vector_search_report
from newsrank.sources.tables import Tables


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or, if not given, in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by base rules and by thresholds of its own language and source."""
    return quality_report(Tables(spark, folder).read("documents"))


def sentence_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document into SentencePiece ids, decode them, and return digests of both."""
    return sentence_piece_report(
        Tables(spark, folder).read("documents"), tokenizer_file("piece_bpe_32k.model", tokenizers)
    )


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Store every document's token ids, and return their places and checksums as read back."""
    return token_file_report(Tables(spark, folder).read("documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words or more that a document with a smaller id has too."""
    return substring_dedup_report(Tables(spark, folder).read("documents"))


def packing(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents' tokens into few sequences of 2048."""
    return pack(Tables(spark, folder).read("documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Divide the documents into 16 shards of nearly equal size."""
    return sharding_report(Tables(spark, folder).read("documents"))


def simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by differences of two bits or fewer."""
    return near_duplicate_report(Tables(spark, folder).read("documents"))


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 vectors with the highest inner products for every twentieth vector."""
    return vector_search_report(Tables(spark, folder).read("embeddings"))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Count every document's tokens."""
    return token_count_report(Tables(spark, folder).read("documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines that an earlier document has too."""
    return line_dedup_report(Tables(spark, folder).read("documents"))


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align every document's tokens of two tokenizers, and tell how usual its pairs of ids are."""
    return alignment_report(
        Tables(spark, folder).read("documents"),
        tokenizer_file("byte_bpe_50k.json", tokenizers),
        tokenizer_file("piece_bpe_32k.model", tokenizers),
    )


def balanced_packing(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents' tokens into sequences of nearly equal cost without padding."""
    return balanced_packing_report(
        Tables(spark, folder).read("documents"), tokenizer_file("byte_bpe_50k.json", tokenizers)
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress every vector to four bytes by learned codebooks."""
    return vector_code_report(Tables(spark, folder).read("embeddings"))
