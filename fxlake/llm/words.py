"""Words of whole texts as stable 64-bit codes, and hashes over runs of them."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from fxlake.llm.memory import Remembered

_WORD = re.compile(r"\w+")
#: Bytes of remembered words per process, and about what one takes.
LIMIT, ENTRY = 80 << 20, 160


class WordCodes(Remembered):
    """Code of every word seen, computed once per process; codes are equal everywhere and never 0."""

    def __missing__(self, word: str) -> int:
        code = xxhash.xxh3_64_intdigest(word) or 1
        if self.held < self.limit:
            self[word] = code
            self.held += ENTRY
        return code


CODES = WordCodes(LIMIT)


def split(text: str | None) -> list[str]:
    """The lower-case words of a text; none for null."""
    return _WORD.findall(text.lower()) if text else []


def codes(text: str | None) -> np.ndarray:
    """The codes of a text's words in order."""
    found = split(text)
    return np.fromiter(map(CODES.__getitem__, found), "u8", len(found))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(words: np.ndarray, positions: tuple[int, ...]) -> np.ndarray:
    """For every place where a run fits, a hash of its words at the given positions only."""
    n = len(words) - positions[-1]
    if n <= 0:
        return np.zeros(0, "u8")
    out = np.zeros(n, "u8")
    for at in positions:
        out = mix(out + words[at:at + n] + np.uint64(0x9E3779B97F4A7C15))
    return out
