"""Byte-level byte-pair encoding by the last token of every prefix, and decoding.

The encoding of a byte string ends in one token only, and what stands before that
token is the encoding of the rest. So a table with the last token of every prefix
holds the encodings of all of them: it is filled from left to right, more bytes are
appended without a change to what is there, and after an edit only the bytes near
it are done again, until the table agrees with the old one.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.memory import Remembered, keep_only

#: Cuts a text into the pieces that are encoded on their own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after its end that decide how long a piece is.
LOOKAHEAD = 2
#: Rows of a batch are returned in parts of about this size.
BATCH_BYTES = 8 << 20


class BytePairs:
    """A vocabulary of byte strings by rank, merged lowest rank first; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        #: The two tokens that each token was merged from, and the reverse.
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        #: Tokens that merging can give; others only stand for pieces that equal them.
        self.made = {token: rank for token, rank in ranks.items() if len(token) == 1}
        if len(self.made) < 256:
            raise ValueError("the vocabulary lacks single bytes")
        for rank, token in sorted(self.tokens.items()):
            for cut in range(1, len(token)):
                pair = self.made.get(token[:cut]), self.made.get(token[cut:])
                if None not in pair and self.apart(*pair):
                    self.parts[rank], self.merged[pair], self.made[token] = pair, rank, rank
                    break
        #: The tokens, read backwards, as a tree: the node below a node (node * 256 + byte), and the token that a node completes.
        self.below: dict[int, int] = {}
        self.at: list[int | None] = [None]
        for token, rank in self.made.items():
            node = 0
            for byte in reversed(token):
                node = self.below.setdefault(node << 8 | byte, len(self.at))
                if node == len(self.at):
                    self.at.append(None)
            self.at[node] = rank
        self.neighbours = Remembered(32 << 20)
        self.pieces = Remembered(128 << 20)

    def apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two tokens side by side.

        Undoes their merges, the latest first, and looks at every two tokens that
        once met at the seam: they must not merge before the next merge beside them.
        """
        before = len(self.ranks) + len(self.tokens)
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            if left in self.parts and (left > right or right not in self.parts):
                before, left = left, self.parts[left][1]
            elif right in self.parts:  # of equal merges the left one comes first
                before, right = right + 1, self.parts[right][0]
            else:
                return True

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each prefix of ``data``, from the empty one (-1) on; ``known`` is the table of a prefix."""
        table = known or [-1]
        below, at, neighbours, back = self.below.get, self.at, self.neighbours, data[::-1]
        for end in range(len(table), len(data) + 1):
            node, start = 0, end
            for byte in back[len(data) - end:]:
                node = below(node << 8 | byte)
                start -= 1
                token = at[node]
                if token is not None:
                    before = table[start]
                    fits = before < 0 or neighbours.get(before << 32 | token)
                    if fits is None:
                        fits = neighbours.add(before << 32 | token, self.apart(before, token), 160)
                    if fits:
                        table.append(token)
                        break
        return table

    def ids_of(self, table: list[int]) -> list[int]:
        """The ids of all that a table covers."""
        ids, end = [], len(table) - 1
        while end:
            ids.append(table[end])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def piece(self, piece: str) -> bytes:
        """The ids of a piece as little-endian unsigned 32-bit integers."""
        data = piece.encode()
        ids = [self.ranks[data]] if data in self.ranks else self.ids_of(self.last_tokens(data))
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for null or empty."""
        known, pieces = self.pieces, self.split.findall(text or "")
        for piece in set(filterfalse(known.__contains__, pieces)):
            ids = known.older.get(piece) or self.piece(piece)
            known.add(piece, ids, 200 + len(piece) + len(ids))
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:  # the memory began anew in between
            return b"".join(map(self.piece, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class EncodedText:
    """A text that is encoded again only where it changes."""

    def __init__(self, pairs: BytePairs, text: str = ""):
        self.pairs, self.text = pairs, ""
        #: Where each piece starts, and its table.
        self.starts: list[int] = []
        self.tables: list[list[int]] = []
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> int:
        """Put ``text`` in the place of the characters from ``start`` to ``end``; returns how many pieces were encoded."""
        old, starts, tables = self.text, self.starts, self.tables
        self.text = old[:start] + text + old[end:]
        longer = len(self.text) - len(old)
        first = max(0, bisect_left(starts, start - LOOKAHEAD + 1) - 1)
        last, new_starts, new_tables = len(starts), [], []
        for match in self.pairs.split.finditer(self.text, starts[first] if starts else 0):
            same = bisect_left(starts, match.start() - longer)
            if match.start() >= start + len(text) and same < len(starts) and starts[same] == match.start() - longer:
                last = same  # from here on the text and its pieces are as before
                break
            new_starts.append(match.start())
            new_tables.append(self._table(match[0], first + len(new_tables)))
        self.starts = starts[:first] + new_starts + [s + longer for s in starts[last:]]
        self.tables = tables[:first] + new_tables + tables[last:]
        return len(new_tables)

    def _table(self, piece: str, number: int) -> list[int]:
        """The table of a piece, continued from that of the old piece with this number as far as they agree."""
        data, known = piece.encode(), [-1]
        if number < len(self.tables):
            held = b"".join(map(self.pairs.tokens.__getitem__, self.pairs.ids_of(self.tables[number])))
            known = self.tables[number][:len(os.path.commonprefix([held, data])) + 1]
        return self.pairs.last_tokens(data, known)

    def ids(self) -> list[int]:
        """The ids of the whole text."""
        out = []
        for table, start, end in zip(self.tables, self.starts, [*self.starts, len(self.text)][1:], strict=True):
            whole = self.pairs.ranks.get(self.text[start:end].encode())
            out += self.pairs.ids_of(table) if whole is None else [whole]
        return out


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a token in base 64 and its rank on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


@lru_cache(maxsize=1)
def _byte_pairs(path: str, pattern: str) -> BytePairs:
    return BytePairs(read_ranks(path), pattern)


def byte_pairs(path: str, pattern: str = PIECES) -> BytePairs:
    """The vocabulary of a file, one per Python process."""
    held = _byte_pairs(path, pattern)
    keep_only(held.pieces, held.neighbours)
    return held


def encode_texts(
    documents: DataFrame, key: str, text: str, ranks: str, pattern: str = PIECES, decode: bool = False
) -> DataFrame:
    """Per row: key and ``ids`` (binary, little-endian unsigned 32-bit) of the whole text.

    With ``decode`` also the bytes that the ids stand for (``decoded``), for comparison.

    Null and empty texts have no ids. Every row is kept, with null and repeated
    keys too; other columns are left out, and an empty table stays empty.
    ``ranks`` is a vocabulary file that every worker can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks, pattern)
        for batch in batches:
            first, held, ids = 0, 0, []
            for row, value in enumerate(batch.column(1)):
                ids.append(pairs.encode(value.as_py()))
                held += len(ids[-1])
                if held >= BATCH_BYTES or row + 1 == batch.num_rows:
                    columns = {key: batch.column(0).slice(first, len(ids)), "ids": pa.array(ids, pa.binary())}
                    if decode:
                        columns["decoded"] = pa.array(map(pairs.decode, ids), pa.binary())
                    yield pa.record_batch(columns)
                    first, held, ids = row + 1, 0, []

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids binary" + ", decoded binary" * decode)


def decoded(ranks: str, pattern: str = PIECES):
    """A function of a column of ids: the bytes they stand for; null for null."""

    @F.pandas_udf("binary")
    def run(ids: pd.Series) -> pd.Series:
        decode = byte_pairs(ranks, pattern).decode
        return ids.map(decode, na_action="ignore")

    return run
