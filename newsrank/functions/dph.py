"""The DPH term weight as a Spark column expression.

DPH is the parameter-free divergence-from-randomness model of Amati et al. (TREC 2007).
For a term occurring ``tf`` times in a document of ``dl`` terms, with collection
frequency ``cf``, ``N`` documents and mean document length ``avgdl``::

    f = tf / dl                      (0.99999 when tf = dl)
    score = (1 - f)^2 / (tf + 1) * (tf * log2(tf * avgdl / dl * N / cf)
                                    + 0.5 * log2(2 * pi * tf * (1 - f)))

``arithmetic="truncated"`` computes ``avgdl`` and ``N / cf`` as integer quotients, as
the original batch job did; ``"exact"`` uses real quotients, as the published model.
A score that is NaN or infinite becomes 0; negative scores stay.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ARITHMETIC_MODES = ("truncated", "exact")
# Relative frequency used when a term is the whole document (f = 1 would zero the score).
FULL_DOCUMENT_FREQUENCY = 0.99999


def check_arithmetic(arithmetic: str) -> str:
    if arithmetic not in ARITHMETIC_MODES:
        raise ValueError(f"arithmetic must be one of {ARITHMETIC_MODES}, not {arithmetic!r}")
    return arithmetic


def mean_length(n_docs: int, total_terms: int, arithmetic: str) -> float:
    """avgdl of the model: integer quotient (truncated) or real quotient (exact)."""
    check_arithmetic(arithmetic)
    if arithmetic == "truncated":
        return float(total_terms // n_docs)
    return total_terms / n_docs


def _finite_or_zero(x: Column) -> Column:
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(math.inf)), F.lit(0.0)).otherwise(x)


def dph_term_score(
    tf: Column, cf: Column, dl: Column, n_docs: Column, avgdl: Column, arithmetic: str = "truncated"
) -> Column:
    """DPH weight of one (document, term) match.

    ``n_docs`` and ``avgdl`` are usually literals from the corpus statistics; ``avgdl``
    must already follow the arithmetic mode (see :func:`mean_length`).  Every input
    that would take a logarithm of zero or divide by zero scores 0.
    """
    check_arithmetic(arithmetic)
    tf_d = tf.cast("double")
    dl_d = dl.cast("double")
    if arithmetic == "truncated":
        ratio = F.when(cf > 0, F.call_function("div", n_docs.cast("long"), cf.cast("long"))).cast("double")
    else:
        ratio = F.when(cf > 0, n_docs.cast("double") / cf.cast("double"))
    f = F.when(tf == dl, F.lit(FULL_DOCUMENT_FREQUENCY)).otherwise(tf_d / dl_d)
    inner = tf_d * avgdl.cast("double") / dl_d * ratio
    spread = F.lit(2.0 * math.pi) * tf_d * (F.lit(1.0) - f)
    raw = (
        F.pow(F.lit(1.0) - f, 2) / (tf_d + F.lit(1.0))
        * (tf_d * F.log2(inner) + F.lit(0.5) * F.log2(spread))
    )
    valid = (tf > 0) & (dl > 0) & (cf > 0) & (inner > 0) & (spread > 0)
    return F.when(valid, _finite_or_zero(raw)).otherwise(F.lit(0.0))
