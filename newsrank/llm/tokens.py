"""Fast, exact use of a ``tokenizers`` file: each word is encoded once per Python worker.

The tokenizers used here never join text across a space that is followed by another word, so a
text can be cut before such spaces and the ids of its words put together again.  Texts in which
white space follows a space, or that hold a special token, go to the library whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

WHITE = "\t-\r \x85\xa0  -     　"
#: Words whose ids a worker remembers before it starts afresh (about 200 MB).
MOST_WORDS = 800_000
#: Characters that are split at a time, and words given to the library at a time.
CHARACTERS, WORDS = 1 << 21, 10_000
#: Words of letters that are encoded as one text.
JOINED = 1_000


class WordTokens:
    """Encodes texts with the tokenizer in ``path``; ``keep`` turns a word's ids into what is stored."""

    def __init__(self, path: str, keep: Callable[[list[int]], object]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._keep = keep
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = re.compile("|".join([f" [{WHITE}]", *special]))
        self._words: dict[str, object] = {}
        self.known = self._words.__getitem__
        # Words that differ in case alone are one word to a tokenizer that lower-cases.
        self._lowers = self._encode(["A Z"]) == self._encode(["a z"]) and keep is not len

    def _encode(self, texts: list[str]) -> list[object]:
        return [
            self._keep(x.ids)
            for i in range(0, len(texts), WORDS)
            for x in self._tokenizer.encode_batch_fast(texts[i : i + WORDS], add_special_tokens=False)
        ]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, object]]:
        """Each word with what it gives after a space.

        Words of letters alone are one pre-token each, so many of them are encoded as one text
        and told apart by pre-token; should their numbers differ, each is encoded by itself.
        """
        plain = [w for w in words if w.isalpha()]
        rest = [w for w in words if not w.isalpha()]
        for i in range(0, len(plain), JOINED):
            some = plain[i : i + JOINED]
            found = self._tokenizer.encode(" " + " ".join(some), add_special_tokens=False)
            ids, owners = found.ids, np.array(found.word_ids, dtype=float)
            cuts = [0, *(np.flatnonzero(np.diff(owners)) + 1).tolist(), len(ids)]
            if len(cuts) == len(some) + 1:
                yield from zip(some, [self._keep(ids[a:b]) for a, b in zip(cuts, cuts[1:])], strict=True)
            else:
                rest += some
        yield from zip(rest, self._encode([f" {w}" for w in rest]), strict=True)

    def _learn(self, words: set[str]) -> None:
        """Encode new words, as they are after a space.  A full stop or comma after a letter is a
        token of its own, so words that differ in it alone are encoded once."""
        known = self._words
        if len(known) + len(words) > MOST_WORDS:
            known.clear()
        ended = {w for w in words if len(w) > 1 and w[-1] in ".," and w[-2].isalpha()}
        new = [w for w in (words - ended) | {w[:-1] for w in ended} if w not in known]
        known.update(self._encode_words(new))
        ends = dict(zip(".,", self._encode([".", ","]), strict=True))
        known.update({w: known[w[:-1]] + ends[w[-1]] for w in ended})

    def parts(self, texts: Iterable[str]) -> Iterator[tuple[object, list[str]]]:
        """For each text what its first word (or the whole text) gives, and its other words.

        ``known`` answers for these words until the next text is asked for.
        """
        block, characters = [], 0
        for text in texts:
            block.append(text)
            characters += len(text)
            if characters >= CHARACTERS:
                yield from self._parts(block)
                block, characters = [], 0
        yield from self._parts(block)

    def _parts(self, texts: list[str]) -> Iterator[tuple[object, list[str]]]:
        alike = [x.encode().lower().decode() for x in texts] if self._lowers else texts
        split = [[x] if self._whole.search(y) else y.split(" ") for x, y in zip(texts, alike, strict=True)]
        firsts = self._encode([words.pop(0) for words in split])
        needed = set().union(*split)
        new = needed - self._words.keys()
        if new:
            self._learn(needed if len(new) + len(self._words) > MOST_WORDS else new)
        return zip(firsts, split, strict=True)
