"""Token ids of whole texts by a byte-pair ``tokenizers`` file, at the speed of ``tiktoken``.

Both libraries merge the neighbours with the lowest rank first, so they give the same ids once the
file's vocabulary is written as ranked byte strings.  Two kinds of files are known: byte-level ones
that keep the text as it is, and ones that lower-case it and mark the end of every word.  Special
tokens inside a text, and characters whose class or lower case the libraries may see differently,
send that text to ``tokenizers`` itself.

Texts are looked at in blocks, and each different word of a block is encoded once.  No token joins
text across a space that a word follows; texts in which other white space follows a space are encoded
whole.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsrank.llm.worker_state import kept

#: How byte-level files split a text into words.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space after a space, or a space at the end.
SPACES = r" ([\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)"
#: Characters on whose class and lower case all versions of Unicode in use may not agree.
UNSURE = r"[^\x01-\x{36f}\x{2010}-\x{2027}]"
#: Bytes of text that are looked at together.
BLOCK = 1 << 23
#: Ends every word of a vocabulary that marks word ends; texts that hold it take the slow way.
END = "\0"


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, and the others as the
    characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """The tokenizer in ``path``; ``entries`` has the bytes that each id stands for."""

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_file(path)
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        described = json.loads(self._library.to_str())
        model, byte = described["model"], _byte_of_character()
        suffix = model["end_of_word_suffix"] or ""
        self._split = None
        if suffix:
            self._split = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        ranks = {}
        for token, i in model["vocab"].items():
            ends = bool(suffix) and token.endswith(suffix) and token != suffix
            body = token[: -len(suffix)] if ends else token
            if all(c in byte for c in body):
                ranks[bytes(byte[c] for c in body) + END.encode() * ends] = i
        self._fast = tiktoken.Encoding(
            "ranked", pat_str=f"[^{END}]+{END}" if suffix else BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}
        )
        self.entries = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self.entries[i] = entry
        self.length = np.array([len(e) for e in self.entries])
        self._ends_word = np.array([e[-1:] == END.encode() and len(e) > 1 for e in self.entries])

    def _plain(self, text: str) -> np.ndarray:
        """Ids of a text, with special tokens taken as text."""
        if self._split:
            text = END.join([*self._split.findall(unicodedata.normalize("NFC", text).lower()), ""])
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # runs of some hundred thousand spaces exceed its pattern's memory
            self._library.encode_special_tokens = True
            ids = self._library.encode(text, add_special_tokens=False).ids
            self._library.encode_special_tokens = False
            return np.array(ids, np.uint32)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words as they are after a space, one after the other, and where each word ends."""
        if not self._split:
            ids = self._plain("".join([f" {w}" for w in words]))
            lengths = pc.binary_length(pa.array(words, pa.string())).to_numpy(zero_copy_only=False)
            return ids, np.searchsorted(np.cumsum(self.length[ids]), np.cumsum(lengths + 1)) + 1
        lower = unicodedata.normalize("NFC", " ".join(words)).lower().split(" ")
        parts = [[w] if w.isalpha() else self._split.findall(w) for w in lower]
        text = END.join([*chain.from_iterable(parts), ""])
        ids = self._fast.encode_to_numpy(text, disallowed_special=())
        ends = np.r_[0, np.flatnonzero(self._ends_word[ids]) + 1]
        return ids, ends[np.cumsum([len(p) for p in parts])]

    def encode(self, texts: pa.Array, special: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null: none), one after the other, and where each text starts and ends.

        Special tokens in a text keep their ids; without ``special`` (byte-level files only) they
        are text like any other.
        """
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, UNSURE if self._split else SPACES)
        whole = self._plain
        if special:
            for token in self._special:
                odd = pc.or_(odd, pc.match_substring(texts, token))
            whole = lambda text: np.array(self._library.encode(text, add_special_tokens=False).ids, np.uint32)
        lists = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        starts = lists.offsets.to_numpy()[:-1]
        words = lists.values.dictionary_encode()
        index = words.indices.to_numpy().astype(np.int64)
        # The first word has no space before it, so each text has its own entry for it; it also
        # stands for texts that are encoded whole.
        firsts = [self._plain(w.as_py()) for w in lists.values.take(pa.array(starts))]
        for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
            firsts[i] = whole(texts[i].as_py())
        known = words.dictionary.to_pylist()
        ids, ends = self._words(known)
        index[starts] = len(known) + np.arange(len(texts))
        ends = np.r_[0, ends, len(ids) + np.cumsum([len(f) for f in firsts], dtype=np.int64)]
        ids = np.concatenate([ids, *firsts])
        sizes = np.diff(ends)[index]
        done = np.r_[0, np.cumsum(sizes)]
        found = ids[np.repeat(ends[index] - done[:-1], sizes) + np.arange(done[-1])]
        return found.astype("<u4", copy=False), done[np.r_[starts, len(index)]]


def byte_pairs(path: str) -> BytePairs:
    """The tokenizer in ``path``, loaded once per Python worker."""
    return kept(("byte pairs", path), lambda: BytePairs(path))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BLOCK`` bytes of ``text``, which bounds a task's memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // BLOCK
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield batch.slice(a, b - a)


def encode(path: str, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each with ``end_id`` after it, and where each text starts and ends."""
    ids, ends = byte_pairs(path).encode(texts)
    return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
