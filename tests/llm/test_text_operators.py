"""The text operators against plain Python over small made-up documents."""

import hashlib
import re
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from newsrank.llm import substring_dedup
from newsrank.llm.line_dedup import remove_repeated_passages, without_repeated_passages
from newsrank.llm.packing import pack, sum_of_squares
from newsrank.llm.quality import keep_good, quality_report
from newsrank.llm.sentence_pieces import sentence_piece_report
from newsrank.llm.sharding import sharding_report
from newsrank.llm.simhash import _links, near_duplicate_report, one_of_each
from newsrank.llm.substring_dedup import substring_dedup_report, without_repeated_spans
from newsrank.llm.token_counts import token_count_report
from newsrank.llm.token_files import token_file_report
from newsrank.llm.vector_search import vector_search_report


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_counts_equal_their_definitions(docs, texts):
    for i, row in by_id(quality_report(docs)).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i])
        windows = {}
        for k in range(len(words) - 4):
            windows.setdefault(tuple(words[k : k + 5]), []).append(k)
        covered = {j for v in windows.values() if len(v) > 1 for k in v for j in range(k, k + 5)}
        lines = [x for x in texts[i].split("\n") if x.split()]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[i])), len(lines) - len(set(lines)), len(covered))
        assert tuple(row)[1:6] == want
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_thresholds_follow_the_source(spark):
    """Made-up documents: one source writes many symbols, another none, a third has one document."""
    def text(i, symbols):
        return " ".join([f"word{i}x{k}" for k in range(40)] + ["#$%&" * 5] * symbols)

    rows = [(i, text(i, 2), "en", "code") for i in range(600)] + [(1000 + i, text(i, 0), "en", "prose") for i in range(1800)]
    rows += [(5000, text(0, 2), "en", "prose"), (5001, text(1, 2), "en", "new"), (5002, text(2, 0), "en", "new"), (5003, text(3, 0), None, None)]
    got = by_id(quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert not any(r.base_failed for r in got.values())
    assert {i for i, r in got.items() if not r.kept} == {5000}


def test_repeated_windows_of_fifty_words_go(docs, texts):
    first, got = {}, by_id(substring_dedup_report(docs))
    for i in sorted(texts):
        words = texts[i].encode().split()
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert tuple(got[i])[1:] == (len(words), len(gone), hashlib.sha256(kept).hexdigest())


def test_partitions_of_one_short_text_lose_nothing(spark):
    rows = [(n, " ".join(f"w{n}x{k}" for k in range(n))) for n in range(61)]
    short = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    assert {i: (r.n_words, r.n_removed) for i, r in by_id(substring_dedup_report(short)).items()} == {n: (n, 0) for n in range(61)}


def test_a_sketch_of_anchors_takes_little_memory(monkeypatch):
    monkeypatch.setattr(substring_dedup, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    hashes = np.random.default_rng(3).integers(-(1 << 63), 1 << 63, 1 << 19)
    texts = pa.ListArray.from_arrays(pa.array(np.arange(0, len(hashes) + 1, 1 << 10, dtype=np.int32)), pa.array(hashes))
    tracemalloc.start()
    blocks = sum(1 for _ in substring_dedup._count([pa.RecordBatch.from_arrays([texts], ["hashes"])]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert blocks == 48 and peak < 90 << 20


def test_texts_that_share_an_id_lose_only_their_own_passages(spark):
    passage, other = (" ".join(f"{x}{k}" for k in range(60)) for x in "po")
    rows = [(1, passage), (2, f"start {passage}"), (2, other), (2, "short")]
    got = {tuple(r) for r in without_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, passage), (2, "start"), (2, other), (2, "short")}


def test_repeated_lines_go_from_the_later_document(docs, texts):
    got = {r.row.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert got[2].n_removed == 0 and got[2].kept_text == texts[2]
    assert got[3].n_removed >= 80 and got[3].kept_text.startswith("One more line above")
    assert all(r.n_removed == 0 for i, r in got.items() if i != 3 and "\n" not in texts[i])


def test_short_passages_go_from_between_other_lines(spark):
    rows, want = [], {}
    for i in range(40):
        shared = [f"line {k} of passage {i}" for k in range(2 + i % 4)]
        if i % 3 == 0:
            shared.insert(1, " ")
        rows += [(i, "\n".join([f"above {i}", *shared, f"below {i}"])), (100 + i, "\n".join([f"over {i}", *shared, "", f"under {i}"]))]
        want |= {i: rows[-2][1], 100 + i: f"over {i}\n\nunder {i}"}
    rows += [(200, "above 1\nalone\nline 0 of passage 2"), (201, "again\nagain\nagain"), (None, "again\nagain\nnew")]
    want |= {200: rows[-3][1], 201: rows[-2][1], None: "new"}
    got = {r.row.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.kept_text for i, r in got.items()} == want
    assert all(r.n_lines - r.n_removed == r.kept_text.count("\n") + 1 for r in got.values())


def test_fingerprints_link_texts(docs, texts):
    got = by_id(near_duplicate_report(docs))
    assert len(got) == len(texts)
    assert got[4].component_id == got[0].component_id == 0
    assert got[5].fingerprint == got[6].fingerprint == got[7].fingerprint == "0" * 16
    prints = {i: int(r.fingerprint, 16) for i, r in got.items()}
    group = {i: i for i in got}
    for _ in got:
        for a in got:
            for b in got:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in got.items()} == group


def test_fingerprints_equal_their_definition(docs, texts):
    for i, row in by_id(near_duplicate_report(docs)).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[i]))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        bits = (sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64))
        assert int(row.fingerprint, 16) == sum(bit << b for b, bit in enumerate(bits))


@pytest.mark.parametrize("bits", [0, 2, 5])
def test_links_equal_a_comparison_of_all_pairs(spark, bits):
    rng = np.random.default_rng(bits)
    near = [int(x) for x in rng.integers(-(1 << 63), 1 << 63, 40)]
    near += [x ^ int(sum(1 << int(b) for b in set(rng.integers(0, 63, 1 + k % 7)))) for k, x in enumerate(near * 3)]
    near = sorted(set(near))
    want = {(a, b) for a in near for b in near if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}
    got = [tuple(r) for r in _links(spark.createDataFrame([(x,) for x in near], "print long"), bits).collect()]
    assert set(got) == want and len(got) == len(want)


def test_the_index_of_fingerprints_is_never_broadcast(spark, tmp_path):
    spark.range(2000).select(F.xxhash64("id").alias("print")).write.parquet(f"{tmp_path}/prints")
    plan = _links(spark.read.parquet(f"{tmp_path}/prints"), 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_row_stays_of_repeated_rows_and_rows_without_ids(spark):
    texts = [" ".join(f"{x}{k}" for k in range(40)) for x in "abc"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2])]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), 3, 2).collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == [(1, texts[0]), (None, texts[1]), (None, texts[2])]


def test_token_counts_and_files_equal_the_library(docs, texts, tokenizers):
    counted = by_id(token_count_report(docs, f"{tokenizers}/byte_bpe_50k.json"))
    stored = by_id(token_file_report(docs, f"{tokenizers}/word_bpe_49k.json"))
    by_bytes, by_words = (Tokenizer.from_file(f"{tokenizers}/{x}.json") for x in ("byte_bpe_50k", "word_bpe_49k"))
    start = 0
    for i in sorted(texts):
        n = len(by_bytes.encode(texts[i], add_special_tokens=False).ids)
        assert tuple(counted[i])[1:] == (len(texts[i].encode()), n, n > 512)
        ids = np.array([*by_words.encode(texts[i], add_special_tokens=False).ids, 2], "<u4")
        assert tuple(stored[i])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_sentence_pieces_equal_the_library(docs, texts, tokenizers):
    model = f"{tokenizers}/piece_bpe_32k.model"
    library, digest = SentencePieceProcessor(model_file=model), lambda x: hashlib.sha256(x.encode()).hexdigest()
    for i, row in by_id(sentence_piece_report(docs, model)).items():
        ids = library.encode(texts[i])
        assert tuple(row)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))


def test_pieces_fill_sequences_without_gaps(docs, texts, tokenizers):
    rows = pack(docs, f"{tokenizers}/byte_bpe_50k.json").toPandas().sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id")["length"]
    assert (rows["offset"] == filled.cumsum() - rows["length"]).all() and filled.sum().max() <= 2048
    library = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    for i, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*library.encode(texts[i], add_special_tokens=False).ids, 0], "<u4")
        assert own["length"].sum() == len(ids) and (own["length"].iloc[1:] == 2048).all()
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())


def test_sum_of_squares_prefers_common_gaps():
    bins, places = sum_of_squares(np.array([6, 6, 4, 4, 10]), 10)
    assert bins.max() == 2 and sorted(places.tolist()) == [0, 0, 0, 6, 6]


def test_shards_are_nearly_equal_even_with_one_frequent_key(spark):
    rows = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 > 0, F.col("id")).alias("doc_id"),
        F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"),
    )
    shards = sharding_report(rows).toPandas().groupby("shard")
    assert shards["size"].sum().max() - shards["size"].sum().min() < 1000 and len(shards) == 16
    assert (shards["slot"].max() + 1 == shards["slot"].nunique()).all() and (shards["slot"].min() == 0).all()


def test_search_finds_the_best_products(spark):
    rng = np.random.default_rng(5)
    table = np.round(rng.normal(size=(300, 8)), 1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)] + [(400, None), (420, [1.0, None]), (440, [float("nan")])]
    got = {tuple(r) for r in vector_search_report(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    whole, want = np.floor(table * 64), set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:20]
        want |= {(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)}
    assert got == want


@pytest.mark.parametrize("stage", [keep_good, without_repeated_passages, without_repeated_spans, lambda d: one_of_each(d, 3, 2)])
def test_filters_keep_columns_and_take_odd_tables(docs, stage):
    assert stage(docs).columns == docs.columns
    assert stage(docs.where("false")).count() == 0
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    assert stage(unnamed.unionByName(unnamed)).count() <= 2 * docs.count()
