"""DPH term scores and title distances on hand-computed vectors."""

import pytest

from newsrank.functions.distance import title_distance, titles_far_apart
from newsrank.functions.dph import dph_term_score
from newsrank.operators.index import term_frequencies
from pyspark.sql import functions as F

# tf, cf, dl, mean length (real), N, truncated score, exact score
VECTORS = [
    (3, 50, 100, 120.0, 5000, 6.485581, 6.485581),
    (1, 3000, 100, 120.7, 5000, 0.775030, 1.140292),
    (1, 4000, 1000, 100.0, 5000, -0.996455, -0.835813),
    (2, 6000, 100, 120.0, 5000, 0.0, 1.220084),
    (0, 50, 100, 120.0, 5000, 0.0, 0.0),
    (0, 0, 100, 120.0, 5000, 0.0, 0.0),
    (1, 50, 1, 120.0, 5000, 0.0, 0.0),
    (40000, 50000, 100000, 120.0, 670000, 3.342739, 3.358478),
]


def test_dph_vectors(spark):
    df = spark.createDataFrame(
        [(tf, cf, dl, float(int(m)), m, n) for tf, cf, dl, m, n, _, _ in VECTORS],
        "tf long, cf long, dl long, avgdl_t double, avgdl_e double, n long",
    )
    def args(avg):
        return (F.col("tf"), F.col("cf"), F.col("dl"), F.col("n"), F.col(avg))

    out = df.select(
        dph_term_score(*args("avgdl_t"), "truncated").alias("t"),
        dph_term_score(*args("avgdl_e"), "exact").alias("e"),
    ).collect()
    for row, vec in zip(out, VECTORS):
        assert row.t == pytest.approx(vec[5], abs=1e-6)
        assert row.e == pytest.approx(vec[6], abs=1e-6)


TITLES = [
    ("James Bond returns", "James Bond returned", 2 / 19, True),
    ("kitten", "sitting", 3 / 7, True),
    ("abcd", "abxy", 0.5, False),
    ("ABCD", "abcd", 1.0, False),
    ("", None, 0.0, True),
    ("", "a b", 2 / 3, False),
    ("café", "cafe", 0.25, True),
]


def test_title_distance_vectors(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in TITLES], "a string, b string")
    out = df.select(
        title_distance(F.col("a"), F.col("b")).alias("d"),
        titles_far_apart(F.col("a"), F.col("b"), 0.5).alias("far"),
    ).collect()
    for row, (_, _, d, near) in zip(out, TITLES):
        assert row.d == pytest.approx(d)
        assert row.far == (not near)


def test_terms_are_counted_within_each_document(spark):
    docs = [(f"d{i}", None if i == 5 else [f"t{j % (1 + i % 4)}" for j in range(i % 9)], i % 9) for i in range(2500)]
    table = spark.createDataFrame(docs, "doc_id string, terms array<string>, doc_length long").coalesce(1)
    want = {(d, t, terms.count(t), n) for d, terms, n in docs for t in terms or []}
    got = [tuple(r) for r in term_frequencies(table).collect()]
    assert set(got) == want and len(got) == len(want)
