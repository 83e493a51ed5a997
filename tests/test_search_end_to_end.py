"""search on the odd tables (nulls, repeats, repeated keys) against a plain-Python run."""

import os

import pandas as pd
import pytest

from newsrank import jobs
from tests.reference import dph, greedy, terms


def python_search(folder, exact=False, k=10, threshold=0.5):
    arts = pd.read_parquet(os.path.join(folder, "articles.parquet"))
    queries = pd.read_parquet(os.path.join(folder, "queries.parquet"))
    stop = {w.strip().lower() for w in pd.read_parquet(os.path.join(folder, "stopwords.parquet"))["word"]}
    best = {}
    for a in arts.itertuples():
        if a.title is None:
            continue
        blocks = [] if a.contents is None else list(a.contents)
        paras = [b["content"] for b in blocks if b is not None and b["subtype"] is not None and b["subtype"].lower() == "paragraph"][:5]
        date = None if pd.isna(a.published_date) else int(a.published_date)
        key = (date is not None, date or 0, a.title, [(p is not None, p or "") for p in paras])
        if a.id not in best or key > best[a.id][0]:
            best[a.id] = (key, a.title, paras)
    docs = {}
    for doc_id, (_, title, paras) in best.items():
        text = " ".join(p for p in paras if p is not None) + " " + title
        docs[doc_id] = (title, terms(text, stop))
    n = len(docs)
    total = sum(len(t) for _, t in docs.values())
    tf = {}
    cf = {}
    for d, (_, ts) in docs.items():
        for t in ts:
            tf[(d, t)] = tf.get((d, t), 0) + 1
            cf[t] = cf.get(t, 0) + 1
    by_term = {}
    for (d, t) in tf:
        by_term.setdefault(t, []).append(d)
    out = []
    for q in queries.itertuples():
        qt = terms(q.query, stop)
        cands = {d for t in qt for d in by_term.get(t, [])}
        hits = []
        for d in cands:
            dl = len(docs[d][1])
            s = 0.0
            for t in qt:
                s += dph(tf.get((d, t), 0), cf.get(t, 0), dl, n, total, exact)
            hits.append((d, s / len(qt), docs[d][0]))
        for rank, (d, s, title) in enumerate(greedy(hits, k, threshold), 1):
            out.append((q.query_id, rank, d, s, title))
    return sorted(out)


@pytest.mark.parametrize("exact", [False, True])
def test_search_matches_plain_python(spark, data_dir, exact):
    folder = os.path.join(data_dir, "odd")
    job = jobs.search_exact if exact else jobs.search
    got = sorted((r.query_id, r.rank, r.doc_id, r.score, r.title) for r in job(spark, folder).collect())
    want = python_search(folder, exact)
    assert [g[:3] + g[4:] for g in got] == [w[:3] + w[4:] for w in want]
    for g, w in zip(got, want):
        assert g[3] == pytest.approx(w[3], rel=1e-9, abs=1e-12)
