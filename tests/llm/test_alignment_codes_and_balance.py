"""Token alignment, vector codes and balanced packing against plain Python over small made-up rows."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from newsrank.llm.balanced_packing import balanced, balanced_packing_report, cost
from newsrank.llm.byte_pairs import BytePairs
from newsrank.llm.packing import sum_of_squares
from newsrank.llm.token_alignment import align, alignment_report, ranks
from newsrank.llm.vector_codes import Codebook, vector_code_report


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fast_ids_equal_the_library(texts, tokenizers, file):
    library, fast = Tokenizer.from_file(f"{tokenizers}/{file}"), BytePairs(f"{tokenizers}/{file}")
    odd = ["ΟΔΟΣ. Σς", "a\0b", "İIıi ﬁ Ǆ é́ 'S don'T’s", "\x1c\x85  x", "x" * 3000, " " * 1_000_000 + "x", "\U0001e5d0 ၀ 1²½", "<|startoftext|> a<|endoftext|>"]
    every = [*texts.values(), *odd, "a  b", " a", "a ", None, "two words", "two words"]
    ids, ends = fast.encode(pa.array(every))
    for text, a, b in zip(every, ends, ends[1:]):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert fast.encode(pa.array([], pa.string()))[1].tolist() == [0]


@given(st.sets(st.integers(1, 99)), st.sets(st.integers(1, 99)))
@settings(deadline=None)
def test_galloping_finds_the_first_end_not_before(a, b):
    a, b = sorted(a | {100}), sorted(b | {100})
    assert ranks(a, b) == [next(i for i, x in enumerate(b) if x >= end) for end in a]


def plainly_aligned(text, a_library, b_library):
    """Ids of both sides, linked index pairs and groups, by comparing the byte range of every pair."""
    byte = {c: b for b, c in enumerate(byte_characters())}
    a = a_library.encode(" " + text, add_special_tokens=False).ids
    b = b_library.encode(text)
    a_bytes = [bytes(byte[c] for c in a_library.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:-1], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b_library.id_to_piece(i)) for i in b)]
    if not text or b"".join(a_bytes) != b"".join(b_bytes):
        return [], [], [], []
    a_ends, b_ends = (np.cumsum([0, *map(len, x)]).tolist() for x in (a_bytes, b_bytes))
    links = [(i, j) for i in range(len(a)) for j in range(len(b)) if max(a_ends[i], b_ends[j]) < min(a_ends[i + 1], b_ends[j + 1])]
    cuts = sorted(set(a_ends) & set(b_ends))
    inside = lambda ids, ends, x, y: ",".join(str(i) for i, e in zip(ids, ends[1:]) if x < e <= y)
    return a, b, links, [f"{inside(a, a_ends, x, y)}|{inside(b, b_ends, x, y)}" for x, y in zip(cuts, cuts[1:])]


def byte_characters():
    """The character that byte-level vocabularies use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@pytest.mark.parametrize("frequent", [1 << 20, 8])
def test_alignment_equals_a_comparison_of_all_ranges(docs, texts, tokenizers, frequent):
    files = f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"
    libraries = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    libraries[0].encode_special_tokens = True
    short = docs.where("length(text) < 3000 or text is null")
    plain = {i: plainly_aligned(t, *libraries) for i, t in texts.items() if len(t) < 3000}
    assert plain[9][0] == [] and "▁" in texts[9]
    count = Counter((a[i], b[j]) for a, b, links, _ in plain.values() for i, j in links)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    got = {r.doc_id: tuple(r)[1:] for r in alignment_report(short, *files, frequent).collect()}
    written = {r.doc_id: r.groups for r in align(short, *files).collect()}
    for i, (a, b, links, groups) in plain.items():
        pairs = [(a[x], b[y]) for x, y in links]
        best = sum(count[p] == highest[p[1]] for p in pairs)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        assert got[i] == (len(a), len(b), len(groups), len(links), best, sum(count[p] for p in pairs), digest)
        assert written[i] == ";".join(groups)
    assert alignment_report(docs.where("false"), *files).count() == 0


def test_balanced_sequences_are_full_and_hold_every_token_once(docs, texts, tokenizers):
    file = f"{tokenizers}/byte_bpe_50k.json"
    rows = balanced_packing_report(docs.unionByName(docs.where("doc_id = 2")), file).toPandas()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        filled = own["length"].cumsum()
        assert (own["offset"] == filled - own["length"]).all()
        assert filled.iloc[-1] == 2048 or filled.iloc[-1].bit_count() == 1
    library = Tokenizer.from_file(file)
    for i, own in rows.groupby("doc_id"):
        ids = np.array([*library.encode(texts[i], add_special_tokens=False).ids, 1], "<u4")
        assert (own["doc_tokens"] == len(ids)).all() and own["length"].sum() == len(ids) * (2 if i == 2 else 1)
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own.itertuples())
    assert balanced_packing_report(docs.where("false"), file).count() == 0


def test_costs_are_nearer_to_each_other_than_in_the_fullest_packing():
    lengths = np.sort(np.random.default_rng(3).lognormal(5.5, 1, 3000).astype(int).clip(1, 1000))[::-1]
    pieces, sequences = balanced(lengths.tolist(), 2048, 64)
    _, _, length, sequence, _ = np.array(pieces).T
    spent = np.bincount(sequence, cost(length, 64))[: lengths.sum() // 2048]
    full = np.bincount(sum_of_squares(lengths, 2048)[0], cost(lengths, 64))
    assert spent.std() < 0.3 * full.std() and spent.max() < full.max()
    assert len(pieces) < len(lengths) + 2 * sequences


@pytest.mark.parametrize("spread", [1, 400])
def test_masks_find_the_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-3, 4, (200, 5)) * spread
    parts = np.concatenate([rng.integers(-5 * spread, 5 * spread, (500, 5)), entries[:50], [[10**7] * 5]])
    index, distance = Codebook(entries).nearest(parts)
    every = ((parts[:, None] - entries) ** 2).sum(2)
    assert (index == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_vector_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(11)
    table = np.round(rng.normal(size=(700, 8)) + rng.integers(0, 3, (700, 1)), 2)
    rows = [(int(i), [float(x) for x in table[i]], int(i) % 3 or None) for i in rng.permutation(700)]
    odd = [(800, None, 1), (801, [1.0, None] * 4, 1), (802, [float("inf")] * 8, 2)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(5)
    parts = np.floor(table * 1024).astype(int).reshape(700, 4, 2).swapaxes(0, 1)
    books, nearest = parts[:, :256].copy(), lambda p: ((parts[p][:, None] - books[p]) ** 2).sum(2)
    for _ in range(4):
        for p in range(4):
            chosen = nearest(p).argmin(1)
            for e in set(chosen.tolist()):
                books[p, e] = parts[p][chosen == e].sum(0) // (chosen == e).sum()
    codes = np.stack([nearest(p).argmin(1) for p in range(4)], 1)
    errors = sum(nearest(p).min(1) for p in range(4))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = {None if i == 0 else i: int(errors[np.arange(700) % 3 == i].sum()) for i in range(3)}
    want = {(i, bytes(codes[i].tolist()).hex(), int(errors[i]), labels[i % 3 or None], digest) for i in range(700)}
    assert {tuple(r) for r in vector_code_report(vectors).collect()} == want


def test_vector_codes_of_few_repeated_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>, label int, code string"
    few = spark.createDataFrame([(None, [0.5, 1.0], 1, "x"), (3, [0.5], None, "x"), (3, [0.5], None, "x"), (4, [], 2, "x")], schema)
    got = vector_code_report(few).collect()
    assert len(got) == 4 and all(r.error == r.label_error == 0 for r in got)
    assert vector_code_report(few.where("false")).count() == 0
