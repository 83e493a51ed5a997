"""Arrow-batched stemming of token lists.

Spark has no Porter stemmer, so stemming is the one analyzer step that runs in Python.
Each Arrow batch is dictionary-encoded first, so the Python stemmer runs once per
distinct token of the batch (and a per-worker cache skips tokens seen before); the
lists are rebuilt with vectorized Arrow ``take``.  No row-at-a-time Python runs.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from newsrank.functions.porter import stem


def _stem_values(values: pa.Array) -> pa.Array:
    encoded = pc.dictionary_encode(values)
    stems = pa.array([stem(t) for t in encoded.dictionary.to_pylist()], pa.string())
    return pc.take(stems, encoded.indices)


def _stem_lists(lists: pa.Array) -> pa.Array:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten()
    offsets = pc.subtract(lists.offsets, lists.offsets[0])
    stemmed = _stem_values(values) if len(values) else pa.array([], pa.string())
    return pa.ListArray.from_arrays(offsets, stemmed, mask=lists.is_null())


def _stem_tokens(tokens: pa.Array) -> pa.Array:
    if isinstance(tokens, pa.ChunkedArray):
        tokens = tokens.combine_chunks()
    if len(tokens) == 0:
        return pa.array([], pa.string())
    return _stem_values(tokens)


_stem_lists_udf = F.arrow_udf(_stem_lists, ArrayType(StringType()))
_stem_tokens_udf = F.arrow_udf(_stem_tokens, StringType())


def stem_list(col: Column | str) -> Column:
    """Replace every token of an ``array<string>`` column by its Porter stem, in order."""
    return _stem_lists_udf(col)


def stem_token(col: Column | str) -> Column:
    """Porter stem of a ``string`` token column."""
    return _stem_tokens_udf(col)
