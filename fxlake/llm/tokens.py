"""Token ids of whole texts, with the ids of repeated words remembered per process.

Both kinds of tokenizer treat the parts of a text between plain blanks on their
own, so a text's ids are its parts' ids in order. Parts repeat far more often
than texts; remembering them saves most of the encoding.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache
from itertools import filterfalse

import numpy as np

from fxlake.llm.memory import Remembered, keep_only

#: Bytes of remembered parts per process, about what one takes beside its ids, and the length up to which they outlast others.
LIMIT, ENTRY, SHORT = 176 << 20, 150, 9
#: Signs whose lower case depends on their neighbours or library, and the start of special tokens.
OWN_CASE = ("Σ", "İ", "<|")
STOPS = frozenset((".", ","))
_JOINED_BLANKS = re.compile(r"\s\s|\x00")


class Encoder:
    """Ids as little-endian unsigned 32-bit integers; equal to encoding the text at once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known = Remembered(LIMIT)
        #: Whether blanks vanish or, as in byte-level vocabularies, belong to the word after them.
        self.drops_blanks = not self.tokenizer.encode("a b", add_special_tokens=False).ids == self.tokenizer.encode(
            "a", add_special_tokens=False).ids + self.tokenizer.encode(" b", add_special_tokens=False).ids or (
            self.tokenizer.encode(" b", add_special_tokens=False).ids
            == self.tokenizer.encode("b", add_special_tokens=False).ids)

        #: Whether upper and lower case give the same ids.
        self.lowers = self._ids(["A"]) == self._ids(["a"])
        #: The ids that end a word or, where blanks belong to words, begin one.
        self.edges = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.edges[[i for token, i in self.tokenizer.get_vocab().items()
                    if (token.endswith("</w>") if self.drops_blanks else token.startswith("Ġ"))]] = True

    def parts(self, text: str) -> list[str]:
        if self.drops_blanks:
            if self.lowers and not any(sign in text for sign in OWN_CASE):
                text = text.lower()
            return text.replace("\n", " ").split(" ")
        if _JOINED_BLANKS.search(text):  # runs of blanks are tokens of their own
            return [text]
        return text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00")

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for null or empty."""
        parts = self.parts(text or "")
        if len(parts) == 1:
            return self._ids(parts)[0]
        new = set(filterfalse(self.known.__contains__, parts))
        if new:
            if self.known.held > self.known.limit:
                self.forget()
                new = set(filterfalse(self.known.__contains__, parts))
            self.learn(new)
        return b"".join(map(self.known.__getitem__, parts))

    def forget(self) -> None:
        """Make room: short words return most often and stay, unless they alone fill half the memory."""
        short = {part: ids for part, ids in self.known.items() if len(part) <= SHORT}
        size = ENTRY * len(short) + sum(map(len, short.values()))
        self.known.forget()
        if size < self.known.limit // 2:
            self.known.update(short)
            self.known.held = size

    def learn(self, new: set[str]) -> None:
        """Encode new parts. A stop or comma after a letter is a token of its own, so such words need only their stem."""
        ended = {part for part in new if part[-1:] in STOPS and part[-2:-1].isalpha()}
        plain = set(filterfalse(self.known.__contains__, (new - ended) | {part[:-1] for part in ended} | STOPS))
        words = [p for p in plain if p.isalpha()] if self.drops_blanks else [p for p in plain if p[:1] == " " and p[1:].isalpha()]
        found = dict(zip(words, self._words(words), strict=True))
        rest = list(plain.difference(found))
        found.update(zip(rest, self._ids(rest), strict=True))
        self.known.update(found)
        self.known.update({part: self.known[part[:-1]] + self.known[part[-1]] for part in ended})
        self.known.held += ENTRY * (len(found) + len(ended)) + sum(map(len, found.values()))

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of single words, encoded as one text and cut where words end or begin."""
        if not words:
            return []
        joined = (" " if self.drops_blanks else "").join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        edges = np.flatnonzero(self.edges[ids])
        if len(edges) != len(words):  # a word that is more than one to the tokenizer
            return self._ids(words)
        bounds = (4 * np.concatenate([[0], edges + 1] if self.drops_blanks else [edges, [len(ids)]])).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, one per Python process."""
    held = _encoder(path)
    keep_only(held.known)
    return held
