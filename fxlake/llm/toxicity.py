"""Toxic documents, found by a lexicon learned from labelled texts.

The lexicon holds words and word beginnings that occur in toxic texts only. It
is kept as a trie and intersected with Levenshtein automata: reading a word
letter by letter keeps all places of the trie that stay within one edit, so most
words end after a few letters. Every hit is weighted by how sure its entry is
and by its surroundings: quoted or reported words count less than plain ones.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.tables import materialise

#: Shortest word beginning and shortest entry that may be misspelled.
STEM, MISSPELLED = 4, 5
WORD = r"[\p{L}\p{N}]+"
_WORD = re.compile(r"[^\W_]+")
#: Signs and words around a hit that mark it as quoted or reported.
_QUOTED = re.compile(r"[\"“”«»„]|\b(?:said|says|quote|quoted|called|word|term|wrote)\b", re.I)


@dataclass(frozen=True)
class Entry:
    """A lexicon entry; a stem matches any word that begins with it."""

    text: str
    stem: bool
    weight: float
    weight_misspelled: float


class Automaton:
    """The lexicon's trie under at most one edit, made deterministic as words are read."""

    def __init__(self, entries: list[Entry]):
        self.entries = entries
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[int]] = [[]]
        for i, entry in enumerate(entries):
            node = 0
            for letter in entry.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                node = self.children[node][letter]
            self.ends[node].append(i)
        self.letters = {letter for node in self.children for letter in node}
        start = self._close({(0, 0)})
        self.numbers = {start: 0}
        self.states = [start]
        self.moves: list[dict[str, int]] = [{}]
        self.known: dict[str, float] = {}

    def _close(self, state: set[tuple[int, int]]) -> frozenset:
        """Add what is reached by leaving out a letter of an entry."""
        out = set(state)
        for node, edits in state:
            if not edits:
                out.update((child, 1) for child in self.children[node].values())
        return frozenset(out)

    def _move(self, number: int, letter: str) -> int:
        after = set()
        for node, edits in self.states[number]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:  # another letter in its place, or one too many
                after.update((child, 1) for child in self.children[node].values())
                after.add((node, 1))
            if any(self.entries[i].stem for i in self.ends[node]):
                after.add((node, edits))  # a stem goes on with any letter
        state = self._close(after)
        if state not in self.numbers:
            self.numbers[state] = len(self.states) if state else -1
            if state:
                self.states.append(state)
                self.moves.append({})
        return self.numbers[state]

    def weight(self, word: str) -> float:
        """The largest weight of an entry that the word matches; 0: none."""
        number = 0
        for letter in word:
            key = letter if letter in self.letters else ""
            moves = self.moves[number]
            number = moves[key] if key in moves else moves.setdefault(key, self._move(number, key))
            if number < 0:
                return 0.0
        best = 0.0
        for node, edits in self.states[number]:
            for i in self.ends[node]:
                entry = self.entries[i]
                if not edits:
                    best = max(best, entry.weight)
                elif len(entry.text) >= MISSPELLED and not entry.stem:
                    best = max(best, entry.weight_misspelled)
        return best

    def hits(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and weight of the words that match an entry."""
        low = text.lower()
        words = set(_WORD.findall(low))
        new = words.difference(self.known)
        if len(self.known) > 300_000:
            self.known.clear()
            new = words
        self.known.update((w, self.weight(w)) for w in new)
        found = {w for w in words if self.known[w]}
        if not found:
            return []
        source = low if len(low) == len(text) else text
        return [(m.start(), m.end(), self.known[m[0].lower()]) for m in _WORD.finditer(source)
                if m[0].lower() in found]


def score(text: str | None, automaton: Automaton, window: int = 40, quoted: float = 0.25, prior: float = -4.0) -> float:
    """Probability that a text is toxic: the logistic of a prior and its hits, each weighted by its surroundings."""
    if not text:
        return 1 / (1 + math.exp(-prior))
    total = prior
    for start, end, weight in automaton.hits(text):
        marks = _QUOTED.search(text, max(0, start - window), start) or _QUOTED.search(text, end, end + window)
        total += weight * (quoted if marks else 1.0)
        if total > 30:
            break
    return 1 / (1 + math.exp(-total))


def learn_lexicon(labelled: DataFrame, text: str, label: str, least: int = 8, purity: float = 0.97) -> list[Entry]:
    """Words and stems whose distinct occurrences are nearly all in toxic texts.

    An occurrence is a word with the one before it, so copies of a text add
    nothing. An entry needs ``least`` of them and a share of ``purity``. Entries
    are weighted by the log odds of that share, misspelled forms by the odds at
    which words one edit away occur in toxic texts. Stems match as written only,
    so words that are frequent enough keep an entry beside their stem, for their
    misspelled forms. Without toxic texts the lexicon is empty.
    """
    words = F.regexp_extract_all(F.lower(F.col(text)), F.lit(f"({WORD})"))
    pairs = labelled.where(F.col(label).isin(0, 1) & F.col(text).isNotNull()).select(
        F.col(label).alias("toxic"), F.explode(F.arrays_zip(
            words.alias("w"), F.concat(F.array(F.lit("")), words).alias("before"))).alias("p"))
    seen = materialise(
        pairs.where(F.col("p.w").isNotNull()).groupBy("p.w", "p.before").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("only"))
        .groupBy("w").agg(F.sum("only").alias("toxic"), F.sum(1 - F.col("only")).alias("clean")), "word-counts")
    pure = (F.col("toxic") >= least) & (F.col("toxic") >= purity * (F.col("toxic") + F.col("clean")))
    whole = [(r.w, r.toxic, r.clean) for r in seen.where(pure & (F.length("w") >= 3)).collect()]
    stems = [(r.w, r.toxic, r.clean) for r in (
        seen.where(F.length("w") > STEM)
        .select(F.explode(F.transform(F.sequence(F.lit(STEM), F.least(F.length("w") - 1, F.lit(8))),
                                      lambda n: F.substring("w", F.lit(1), n))).alias("w"), "toxic", "clean")
        .groupBy("w").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*").alias("words"))
        .where(pure & (F.col("words") >= 5)).collect())]
    chosen: dict[str, tuple[int, int]] = {}
    for stem, toxic, clean in sorted(stems, key=lambda s: (len(s[0]), s[0])):
        if not any(stem[:n] in chosen for n in range(STEM, len(stem))):
            chosen[stem] = (toxic, clean)
    terms = [(stem, True, *counts) for stem, counts in chosen.items()]
    for word, toxic, clean in whole:
        if len(word) >= MISSPELLED or word not in chosen:
            terms.append((word, False, toxic, clean))
    odds = lambda toxic, clean: max(0.0, math.log((toxic + 0.5) / (clean + 0.5)) + 2.0)
    entries = [Entry(w, stem, odds(t, c), 0.0) for w, stem, t, c in sorted(terms)]
    return [Entry(e.text, e.stem, e.weight, odds(*near)) for e, near in zip(entries, _near(seen, entries), strict=True)]


def _near(seen: DataFrame, entries: list[Entry]) -> list[tuple[float, float]]:
    """Per entry, toxic and clean occurrences of the words one edit away, with a prior of two toxic ones."""
    words = [e.text for e in entries if not e.stem and len(e.text) >= MISSPELLED]
    if not words:
        return [(0, 9)] * len(entries)
    stems = [e.text for e in entries if e.stem]
    for n in sorted(set(map(len, stems))):  # words that a stem covers are no misspelled forms
        seen = seen.where(~F.substring("w", 1, n).isin([t for t in stems if len(t) == n]))
    near = {r.entry: (r.toxic, r.clean) for r in (
        seen.select("*", F.explode(F.array(*map(F.lit, words))).alias("entry"))
        .where((F.abs(F.length("w") - F.length("entry")) <= 1) & (F.col("w") != F.col("entry")))
        .where(F.levenshtein("w", "entry", 1) == 1)
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect())}
    return [(near.get(e.text, (0, 0))[0] + 2, near.get(e.text, (0, 0))[1]) for e in entries]


def toxicity(entries: list[Entry]):
    """A function of a text column that gives its score; null and empty texts get the prior."""
    automata: list[Automaton] = []

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        if not automata:
            automata.append(Automaton(entries))
        return pd.Series(np.array([score(t, automata[0]) for t in texts], "f8"))

    return run
