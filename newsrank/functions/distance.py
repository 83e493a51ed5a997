"""Title distance: edit distance over the longer length, on raw titles.

Insertions, deletions and substitutions cost 1 and are counted over Unicode code
points; case and white space matter.  A null or empty title counts as one space, so
two missing titles are identical (distance 0).  Two titles are near duplicates when
their distance is below the threshold; a distance exactly at the threshold is not.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_title(t: Column) -> Column:
    return F.when(t.isNull() | (t == F.lit("")), F.lit(" ")).otherwise(t)


def title_distance(a: Column, b: Column) -> Column:
    """Exact distance in [0, 1] between two raw titles."""
    ta, tb = _as_title(a), _as_title(b)
    longest = F.greatest(F.length(ta), F.length(tb))
    return F.levenshtein(ta, tb).cast("double") / longest.cast("double")


def titles_far_apart(a: Column, b: Column, threshold: float | Column) -> Column:
    """True when the title distance is at least ``threshold``.

    The edit distance is computed with a cut-off just above ``threshold`` times the
    longer length, so far-apart titles stop early; a distance within the cut-off is
    then compared exactly, so the answer equals ``title_distance(a, b) >= threshold``.
    """
    t = threshold.cast("double") if isinstance(threshold, Column) else F.lit(float(threshold))
    ta, tb = _as_title(a), _as_title(b)
    longest = F.greatest(F.length(ta), F.length(tb))
    limit = F.ceil(t * longest.cast("double")).cast("int") + F.lit(1)
    d = F.call_function("levenshtein", ta, tb, limit)
    return (d < 0) | (d.cast("double") / longest.cast("double") >= t)


def far_from_all(titles: list[str], kept: list[str | None], threshold: float) -> np.ndarray:
    """For each of ``titles``, whether :func:`titles_far_apart` holds for it and every kept title; for use inside tasks."""
    titles = np.array([t or " " for t in titles], dtype=object)
    lengths = np.array([len(t) for t in titles], dtype=int)
    far = np.ones(len(titles), bool)
    for other in kept:
        other = other or " "
        longest = np.maximum(lengths, len(other))
        # The edit distance is at least the difference in length.
        open_ = np.flatnonzero(far & (np.abs(lengths - len(other)) / longest < threshold))
        for some in np.array_split(open_, 1 + lengths[open_].sum() // (1 << 20)):
            far[some] = _edit_distances(titles[some], lengths[some], other) / longest[some] >= threshold
    return far


def _edit_distances(texts: np.ndarray, lengths: np.ndarray, other: str) -> np.ndarray:
    """The edit distance of each text from ``other``, one row of the usual table at a time for all texts."""
    width = lengths.max(initial=0)
    letters = np.zeros((len(texts), width), np.int32)
    for row, text in zip(letters, texts, strict=True):
        row[: len(text)] = [ord(c) for c in text]
    # Small numbers make short work of the usual short titles.
    across = np.arange(width + 1, dtype=np.int16 if width + len(other) < 1 << 14 else np.int64)
    above = np.tile(across, (len(texts), 1))
    for i, c in enumerate(other, 1):
        row = np.empty_like(above)
        row[:, 0] = i
        np.minimum(above[:, 1:] + 1, above[:, :-1] + (letters != ord(c)), out=row[:, 1:])
        # Insertions cost one a step along the row.
        above = np.minimum.accumulate(row - across, axis=1) + across
    return above[np.arange(len(texts)), lengths]
