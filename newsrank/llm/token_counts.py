"""Token counts of whole texts without their token ids.

The pieces of a pre-token (a word with the space before it) are counted once, then joined to how
often each document has it, and summed.  The join happens inside each task, against the counts
that its Python worker already knows: rows of (document, pre-token, frequency) would be several
times larger than the texts, and moving them would cost more than counting a word again on
another worker.  Null texts count as empty; repeated rows are counted alike; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from operator import mul

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from newsrank.llm.tokens import WordTokens
from newsrank.llm.worker_state import kept


def token_count(tokenizer: str) -> Callable[[Column], Column]:
    """A function of a text column: its number of tokens by the ``tokenizers`` file ``tokenizer``."""

    @F.arrow_udf(LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = kept(("counts", tokenizer), lambda: WordTokens(tokenizer, len))
        for texts in batches:
            totals = []
            for first, words in pieces.parts(x or "" for x in texts.to_pylist()):
                frequency = Counter(words)
                totals.append(first + sum(map(mul, frequency.values(), map(pieces.known, frequency))))
            yield pa.array(totals, pa.int64())

    return count


def token_count_report(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """For each document its bytes, its tokens, and whether they exceed ``limit``."""
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = docs.select("doc_id", n_bytes.alias("n_bytes"), token_count(tokenizer)(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
