"""Feed and version jobs against plain-Python versions on the odd and small tables."""

import json
import os
from collections import Counter

import pandas as pd
import pytest

from newsrank import jobs
from newsrank.sources.feed import classify_feed


def payload_ok(payload):
    try:
        obj = json.loads(payload)
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False
    date = obj.get("published_date")
    if date is not None and (isinstance(date, bool) or not isinstance(date, int)):
        return False
    contents = obj.get("contents")
    if contents is not None and not isinstance(contents, list):
        return False
    return all(b is None or isinstance(b, dict) for b in contents or [])


def messages(folder):
    feed = pd.read_parquet(os.path.join(folder, "article_feed.parquet"))
    feed = feed.drop_duplicates("feed_offset")
    out = []
    for r in feed.itertuples():
        payload = None if r.payload is None else r.payload
        kind = "takedown" if payload is None else ("upsert" if payload_ok(payload) else "invalid")
        obj = json.loads(payload) if kind == "upsert" else None
        out.append((r.feed_offset, r.article_key, payload, r.event_time, r.received_at, kind, obj))
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_quarantine(spark, folder):
    want = sorted(m[0] for m in messages(folder) if m[5] == "invalid")
    got = sorted(r.feed_offset for r in jobs.quarantine_feed(spark, folder).collect())
    assert got == want


def test_key_mismatches(spark, folder):
    want = []
    for off, key, _, _, _, kind, obj in messages(folder):
        if kind != "upsert":
            continue
        pid = obj.get("id")
        pid = None if pid is None else str(pid)
        if key is None:
            want.append((off, key, pid, "null_key"))
        elif key != pid:
            problem = "case_only" if pid is not None and key.lower() == pid.lower() else "different"
            want.append((off, key, pid, problem))
    got = sorted(tuple(r) for r in jobs.feed_key_mismatches(spark, folder).collect())
    assert got == sorted(want)


def test_hot_keys(spark, folder):
    msgs = messages(folder)
    per = Counter(m[1] for m in msgs if m[1] is not None)
    top = sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = jobs.feed_hot_keys(spark, folder).orderBy("rank").collect()
    assert [(r.article_key, r.n_messages) for r in got] == top
    for r in got:
        kinds = Counter(m[5] for m in msgs if m[1] == r.article_key)
        assert (r.n_upserts, r.n_takedowns, r.n_invalid) == (kinds["upsert"], kinds["takedown"], kinds["invalid"])
        assert r.share == pytest.approx(r.n_messages / len(msgs))


def paragraphs(contents):
    """Contents of the paragraph blocks (subtype 'paragraph' in any case), nulls included."""
    if contents is None:
        return []
    return [b.get("content") for b in contents if b is not None and str(b.get("subtype")).lower() == "paragraph"
            and b.get("subtype") is not None]


def python_versions(folder):
    arts = pd.read_parquet(os.path.join(folder, "articles.parquet"))
    base = {}
    for a in arts.itertuples():
        date = None if pd.isna(a.published_date) else int(a.published_date)
        key = (
            date is not None, date or 0, a.title is not None, a.title or "", a.article_url is not None,
            a.article_url or "", a.author is not None, a.author or "", a.contents is not None,
        )
        if a.id not in base or key > base[a.id][0]:
            base[a.id] = (key, a)
    changes = {}
    for off, key, _, et, _, kind, obj in messages(folder):
        if kind == "upsert" and obj.get("id") is not None:
            changes.setdefault(str(obj["id"]), []).append((et, off, False, obj))
        elif kind == "takedown" and key is not None:
            changes.setdefault(key, []).append((et, off, True, None))
    history = {}
    for i in set(base) | set(changes):
        vs = []
        if i in base:
            a = base[i][1]
            vs.append((0, None, None, False, a.title, a.author, None if pd.isna(a.published_date) else int(a.published_date),
                       paragraphs(a.contents)))
        for n, (et, off, deleted, obj) in enumerate(sorted(changes.get(i, []), key=lambda c: (c[0], c[1])), 1):
            obj = obj or {}
            vs.append((n, off, et, deleted, obj.get("title"), obj.get("author"), obj.get("published_date"),
                       paragraphs(obj.get("contents"))))
        history[i] = vs
    return history


def test_versions_and_takedowns(spark, folder):
    history = python_versions(folder)
    want = []
    for i, vs in history.items():
        for j, (n, off, et, deleted, title, author, date, _) in enumerate(vs):
            nxt = vs[j + 1][2] if j + 1 < len(vs) else None
            want.append((i, n, off, deleted, title, author, date, et is None, nxt is None))
    got = [
        (r.id, r.version, r.feed_offset, r.is_deleted, r.title, r.author, r.published_date, r.valid_from is None, r.valid_to is None)
        for r in jobs.article_versions(spark, folder).collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    logs = []
    for i, vs in history.items():
        for j, v in enumerate(vs):
            if v[3]:
                was_live = j > 0 and not vs[j - 1][3]
                restored = any(not w[3] for w in vs[j + 1:])
                logs.append((v[1], i, was_live, restored))
    got = sorted((r.feed_offset, r.article_key, r.was_live, r.restored) for r in jobs.takedown_log(spark, folder).collect())
    assert got == sorted(logs)


def test_revision_changes(spark, folder):
    want = []
    for i, vs in python_versions(folder).items():
        for prev, cur in zip(vs, vs[1:]):
            if prev[3] or cur[3]:
                continue
            old, new = Counter(prev[7]), Counter(cur[7])
            want.append((i, cur[0], cur[4] != prev[4], cur[5] != prev[5], sum((new - old).values()), sum((old - new).values())))
    got = [tuple(r) for r in jobs.revision_changes(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_only_a_single_well_formed_object_is_valid(spark):
    # Deliberately malformed payloads, made up for this test.
    payloads = {
        '{"id": "a", "title": "t"}': "upsert",
        ' {"id": "a"} ': "upsert",
        '{"id": "a"}{"id": "b"}': "invalid",
        '{"id": "a"}, {"id": "b"}': "invalid",
        '{"id": "a"} text }': "invalid",
        "{'id': 'a'}": "invalid",
    }
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string")
    assert {r.payload: r.kind for r in classify_feed(rows).collect()} == payloads
