"""JVM-side text analysis expressions: tokenizing and stopword removal.

Tokens are the maximal runs of ASCII letters and digits, extracted *before*
lower-casing (``lower('İ')`` would otherwise turn a non-ASCII letter into ``i``), then
lower-cased.  A token is dropped when it is longer than 20 characters, holds more than
four digits, or repeats one character more than three times in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Token rules of the analyzer.
TOKEN_PATTERN = r"[A-Za-z0-9]+"
MAX_TOKEN_LENGTH = 20
MAX_TOKEN_DIGITS = 4
MAX_CHARACTER_RUN = 3

# A stopword list is a parameter of the analyzer; it is shipped inside the plan as a
# literal set, so its size must stay bounded.
MAX_STOPWORDS = 100_000


def _keep_token(t: Column) -> Column:
    return (
        (F.length(t) <= MAX_TOKEN_LENGTH)
        & (F.length(F.regexp_replace(t, "[^0-9]", "")) <= MAX_TOKEN_DIGITS)
        & ~t.rlike(r"(.)\1{%d}" % MAX_CHARACTER_RUN)
    )


def tokenize(text: Column | str) -> Column:
    """``array<string>`` of the analyzer's tokens of a text column; null text gives ``[]``."""
    text = F.col(text) if isinstance(text, str) else text
    raw = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.filter(F.transform(raw, F.lower), _keep_token)


def normalize_stopword(word: Column | str) -> Column:
    """Stopwords compare trimmed of white space and lower-cased."""
    word = F.col(word) if isinstance(word, str) else word
    return F.lower(F.regexp_replace(word, r"^\s+|\s+$", ""))


def stopword_list(stopwords: DataFrame, column: str = "word") -> list[str]:
    """The distinct normalized stopwords of a table, sorted.

    The list becomes a literal set in the analyzer's plan, so it is fetched with a
    hard bound rather than collected whole.
    """
    words = (
        stopwords.select(normalize_stopword(column).alias("w"))
        .where(F.col("w").isNotNull())
        .distinct()
        .limit(MAX_STOPWORDS + 1)
        .collect()
    )
    if len(words) > MAX_STOPWORDS:
        raise ValueError(f"stopword list exceeds {MAX_STOPWORDS} entries")
    return sorted(r.w for r in words)


def remove_stopwords(tokens: Column | str, stopwords: list[str]) -> Column:
    """Drop every token in the stopword set, keeping order and repeats."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    if not stopwords:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(stopwords))
