import random

import pytest

from newsrank.operators.ranking import diversify
from tests.reference import greedy


def run(spark, hits, k=10, threshold=0.5, batch=200):
    hdf = spark.createDataFrame([(q, d, s) for q, d, s, _ in hits], "query_id long, doc_id string, score double")
    tdf = spark.createDataFrame(list({(d, t) for _, d, _, t in hits}), "doc_id string, title string")
    rows = diversify(hdf, tdf, k, threshold, batch).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.doc_id)
    return out


def test_chain_keeps_first_and_last(spark):
    hits = [(1, "A", 3.0, "aaaaaa"), (1, "B", 2.0, "aaaabb"), (1, "C", 1.0, "aabbbb")]
    assert run(spark, hits) == {1: ["A", "C"]}


def test_refill_after_many_copies(spark):
    hits = [(1, f"z{i:03d}", 1000.0 - i, "zzzzzz") for i in range(250)]
    hits += [(1, f"x{i:02d}", 10.0 - i, c * 6) for i, c in enumerate("abcdefghijkl")]
    expected = ["z000"] + [f"x{i:02d}" for i in range(9)]
    assert run(spark, hits) == {1: expected}
    assert run(spark, hits, batch=7) == {1: expected}


def test_ties_break_on_doc_id(spark):
    hits = [(1, "d2", 1.0, "same"), (1, "d1", 1.0, "same")]
    assert run(spark, hits) == {1: ["d1"]}


def test_no_hits_no_rows(spark):
    assert run(spark, [(1, "a", 1.0, "t")], k=1) == {1: ["a"]}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_sequential_loop(spark, seed):
    rnd = random.Random(seed)
    # Made-up titles from a tiny alphabet, so many pairs are near duplicates.
    titles = ["".join(rnd.choice("ab") for _ in range(rnd.randint(0, 6))) for _ in range(40)] + [None]
    hits = []
    for q in range(6):
        for d in range(rnd.randint(0, 60)):
            hits.append((q, f"q{q}d{d:03d}", float(rnd.randint(0, 8)), rnd.choice(titles)))
    for batch in (3, 200):
        got = run(spark, hits, k=5, batch=batch)
        expected = {}
        for q in range(6):
            kept = greedy([(d, s, t) for qq, d, s, t in hits if qq == q], k=5)
            if kept:
                expected[q] = [d for d, _, _ in kept]
        assert got == expected


def test_rank_results_numbers_every_hit(spark):
    from newsrank.operators.ranking import rank_results

    rows = [(1 if i % 3 else 2, f"d{i:03d}", float(i % 7)) for i in range(200)]
    hdf = spark.createDataFrame(rows, "query_id long, doc_id string, score double")
    got = sorted((r.query_id, r.rank, r.doc_id) for r in rank_results(hdf).collect())
    want = []
    for q in (1, 2):
        hits = sorted((h for h in rows if h[0] == q), key=lambda h: (-h[2], h[1]))
        want += [(q, i + 1, h[1]) for i, h in enumerate(hits)]
    assert got == sorted(want)
