"""SentencePiece BPE encoding and decoding, exact, by backtracking over longest matches.

Merging pairs until none is left costs time for every pair of a text.  Here an Aho-Corasick
automaton finds all pieces in a word at once, and the encoder takes the longest one at each
place.  Two neighbours are compatible if merging their joined text again never joins a part of
one to a part of the other; a row of pieces whose neighbours are all compatible is exactly what merging would give.  Where
no piece fits, the encoder goes back and tries a shorter one, and a bitfield marks places from
which no way leads on, so none is tried twice.

No piece runs across a space into the next word, so words are encoded one by one, each once per
Python worker.  Characters that the model lacks become pieces for their bytes.  The model must
leave texts unnormalized, add a space in front, and have byte pieces.

Null texts count as empty: no ids, and the empty text again.  Decoding gives the text back, with
each U+2581 as a space.  Repeated rows are encoded alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from newsrank.llm.worker_state import kept

SPACE = "▁"
#: Words, and pairs of pieces, that a worker remembers before it starts afresh.
MOST_WORDS, MOST_PAIRS = 400_000, 200_000


class Pieces:
    """The pieces of a SentencePiece BPE model, and what their merges imply."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.text = [model.id_to_piece(i) for i in ids]
        self.byte = {int(self.text[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.id = {self.text[i]: i for i in normal}
        # The best score is merged first, so pieces are ranked by it; characters are there from the start.
        self._rank = {p: -model.get_score(i) for p, i in self.id.items() if len(p) > 1}
        self._grown: dict[str, tuple[list, list]] = {}
        self._compatible: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in sorted(self.id, key=len):
            if self._learn(piece):
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        known = "".join(re.escape(p) for p in self.id if len(p) == 1)
        self._parts = re.compile(f"[{known}]+|[^{known}]")
        # What each id adds to a decoded text.
        self.decoded = [t.replace(SPACE, " ").encode() for t in self.text]
        for value, i in self.byte.items():
            self.decoded[i] = bytes([value])
        for i in ids:
            if model.is_control(i):
                self.decoded[i] = b""
            elif model.is_unknown(i):
                self.decoded[i] = " ⁇ ".encode()

    def merged(self, text: str, left: int = 1) -> list[str]:
        """Pieces of a short text by the definition: merge the best pair, leftmost first, until
        none is known or ``left`` parts are left."""
        parts = list(text)
        while len(parts) > left:
            ranks = [self._rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _learn(self, piece: str) -> bool:
        """Record how a piece's last and first parts grow while it is merged: each part with the
        worst rank that was needed for it.  False if merging its text gives something else."""
        if len(piece) == 1:
            self._grown[piece] = [(piece, -np.inf)], [(piece, -np.inf)]
            return True
        parts = self.merged(piece, 2)
        if len(parts) != 2 or any(p not in self._grown for p in parts):
            return False
        first, last = (self._grown[p] for p in parts)
        whole = (piece, max(self._rank[piece], first[0][-1][1], last[0][-1][1]))
        self._grown[piece] = [*last[0], whole], [*first[1], whole]
        return True

    def _fit(self, left: str, right: str) -> bool:
        """True if merging both texts together leaves the border between them."""
        fits = self._compatible.get((left, right))
        if fits is None:
            if len(self._compatible) > MOST_PAIRS:
                self._compatible.clear()
            fits = self._compatible[left, right] = self._merge_again(self._grown[left][0], self._grown[right][1])
        return fits

    def _merge_again(self, left: list, right: list) -> bool:
        rank, i, j, worst = self._rank, 0, 0, np.inf
        while True:
            across = rank.get(left[i][0] + right[j][0], worst)
            next_left = left[i + 1][1] if i + 1 < len(left) else worst
            next_right = right[j + 1][1] if j + 1 < len(right) else worst
            # Of equal pairs the leftmost is merged first.
            if across < next_left and across <= next_right and across < worst:
                return False
            if next_left == next_right == worst:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _backtracked(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all known."""
        matches: list[list[str]] = [[] for _ in text]
        for last, piece in self._automaton.iter(text):
            matches[last + 1 - len(piece)].append(piece)
        dead = bytearray(len(text) + 1)
        taken: list[tuple[str, int]] = []  # a piece, and how many shorter ones are left to try there
        at, left = 0, len(matches[0])
        while at < len(text):
            while left:
                left -= 1
                piece = matches[at][left]
                if not dead[at + len(piece)] and (not taken or self._fit(taken[-1][0], piece)):
                    taken.append((piece, left))
                    at += len(piece)
                    left = len(matches[at]) if at < len(text) else 0
                    break
            else:
                dead[at] = 1
                piece, left = taken.pop()
                at -= len(piece)
        return [piece for piece, _ in taken]

    def encode(self, word: str) -> list[int]:
        """Ids of a word with the spaces before it, written as U+2581."""
        ids = []
        for part in self._parts.findall(word):
            if part[0] in self.id:
                ids += [self.id[p] for p in self._backtracked(part)]
            else:
                ids += [self.byte[b] for b in part.encode()]
        return ids


_RUNS = re.compile(f"{SPACE}+[^{SPACE}]*")


class _Encoder:
    def __init__(self, path: str):
        self.pieces = Pieces(path)
        self._words: dict[str, bytes] = {}

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        text = text.replace(SPACE, " ")
        # Every word starts with a space once one is put in front; runs of spaces stay together.
        single = "  " not in text and text[0] != " " and text[-1] != " "
        words = text.split(" ") if single else [w[1:] for w in _RUNS.findall(SPACE + text.replace(" ", SPACE))]
        known = self._words
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > MOST_WORDS:
                known.clear()
            for w in words:
                if w not in known:
                    known[w] = np.array(self.pieces.encode(SPACE + w), "<i4").tobytes()
            return b"".join([known[w] for w in words])


def _lists(packed: list[bytes]) -> pa.ListArray:
    """Packed ids as an Arrow list column."""
    ends = np.cumsum([0, *(len(x) // 4 for x in packed)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def _texts(pieces: Pieces, lists: pa.ListArray) -> pa.Array:
    """The texts that lists of ids stand for."""
    ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    texts = (b"".join(map(pieces.decoded.__getitem__, ids[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:], strict=True))
    return pa.array([x.removeprefix(b" ").decode(errors="replace") for x in texts], pa.string())


def encoded_and_decoded(model: str) -> Callable[[Column], Column]:
    """A function of a text column: its ``ids`` by the SentencePiece file ``model``, and the
    ``text`` they stand for.

    Both come from one function, so that a task needs one Python worker with one model.
    """

    @F.arrow_udf(StructType().add("ids", ArrayType(IntegerType())).add("text", StringType()))
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept(("sentencepiece", model), lambda: _Encoder(model))
        for texts in batches:
            ids = _lists([encoder(x) for x in texts.to_pylist()])
            yield pa.StructArray.from_arrays([ids, _texts(encoder.pieces, ids)], names=["ids", "text"])

    return both


def sentence_piece_report(docs: DataFrame, model: str) -> DataFrame:
    """For each document its number of ids, and digests of the ids and of the decoded text."""
    both = docs.select("doc_id", encoded_and_decoded(model)(F.col("text")).alias("both")).select("doc_id", "both.*")
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
