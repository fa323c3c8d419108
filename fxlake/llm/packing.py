"""Packing documents into sequences of a fixed number of tokens.

How many documents have each length decides how well they pack, so the plan is
made on that histogram, which has at most one entry per token of a sequence.
Sets that provably belong to a best packing (dominance in the sense of Martello
and Toth) are fixed first; best fit places the rest, longest first. Documents
then take the places that the plan has for their length.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.tables import materialise, number_rows
from fxlake.llm.tokens import encoder

BATCH_BYTES = 8 << 20

#: Lengths of one sequence in order, and how many sequences are filled this way.
Pattern = tuple[tuple[int, ...], int]


def fix_dominant(counts: Counter, capacity: int) -> list[Pattern]:
    """Take sets from ``counts`` that dominate every other set with the same longest document.

    For a document with ``room`` left beside it, that is: nothing, where nothing
    fits; one that fills the room; the longest that fits, where two never fit; or
    the longest and the longest after it, where three never fit and no other pair
    has a longer second. What such a set replaces fits where its members were.
    """
    fixed: list[Pattern] = []
    for longest in sorted(counts, reverse=True):
        while counts[longest] > 0:
            rest = counts.copy()
            rest[longest] -= 1
            lengths = sorted(n for n, c in rest.items() if c > 0)
            small = [n for n in lengths[:3] for _ in range(min(3, rest[n]))][:3]
            room = capacity - longest
            fitting = lengths[: bisect_right(lengths, room)]
            if not fitting:
                chosen = (longest,)
            elif fitting[-1] == room or sum(small[:2]) > room or len(small) < 2:
                chosen = (longest, fitting[-1])
            elif sum(small) > room or len(small) < 3:
                chosen = dominant_pair(longest, fitting, rest, room)
            else:
                chosen = None
            if chosen is None:
                break
            need = Counter(chosen)
            times = min(counts[n] // k for n, k in need.items())
            for n, k in need.items():
                counts[n] -= k * times
            fixed.append((chosen, times))
    return fixed


def dominant_pair(longest: int, fitting: list[int], rest: Counter, room: int) -> tuple[int, ...] | None:
    first = fitting[-1]

    def partner(n: int) -> int:
        """The longest that fits beside ``n`` and is no longer than it; 0: none."""
        at = bisect_right(fitting, min(n, room - n)) - 1
        if at >= 0 and fitting[at] == n and rest[n] < 2:
            at -= 1
        return fitting[at] if at >= 0 else 0

    second = partner(first)
    return (longest, first, second) if second and second >= max(map(partner, fitting)) else None


def best_fit(counts: Counter, capacity: int) -> list[Pattern]:
    """Place all of ``counts``, longest first, each where the least room stays."""
    by_room: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for length in sorted((n for n, c in counts.items() if c > 0), reverse=True):
        left, room = counts[length], length
        while left:
            while room <= capacity and not by_room[room]:
                room += 1
            # A sequence that took one is the fullest that can take the next.
            content, times = by_room[room].pop() if room <= capacity else ((), left)
            free = room if content else capacity
            each = min(free // length, left)
            used = min(times, left // each)
            by_room[free - each * length].append((content + (length,) * each, used))
            left -= used * each
            if content and times > used:
                by_room[free].append((content, times - used))
    return [pattern for patterns in by_room for pattern in patterns]


def plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """How to fill sequences with documents of the given lengths."""
    left = Counter(counts)
    return fix_dominant(left, capacity) + best_fit(left, capacity)


def cut(size: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full ones, after one with what is left over."""
    first = size % capacity or min(size, capacity)
    return [(0, first), *((at, capacity) for at in range(first, size, capacity))]


def tokenise_pieces(
    documents: DataFrame, key: str, text: str, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = False
) -> DataFrame:
    """Each document's ids and ``end_id``, cut to ``capacity``: key, piece, start, length, ids_crc32 (and ids)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, struct.pack("<I", end_id)
        for batch in batches:
            rows, held = [], 0
            for k, t in zip(batch.column(0), batch.column(1), strict=True):
                ids = encode(t.as_py()) + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    own = ids[4 * start:4 * (start + length)]
                    rows.append((k.as_py(), piece, start, length, zlib.crc32(own), own))
                    held += len(own) if keep_ids else 64
                if held > BATCH_BYTES:
                    yield table(rows, batch.schema.field(0).type)
                    rows, held = [], 0
            if rows:
                yield table(rows, batch.schema.field(0).type)

    def table(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        keys, pieces, starts, lengths, sums, ids = zip(*rows, strict=True)
        columns = {
            key: pa.array(keys, key_type), "piece": pa.array(pieces, pa.int32()), "start": pa.array(starts, pa.int64()),
            "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
        return pa.record_batch(columns | ({"ids": pa.array(ids, pa.binary())} if keep_ids else {}))

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def pack(pieces: DataFrame, key: list[str], length: str, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, at most ``capacity`` tokens to a sequence.

    Every row is placed, repeated ones too. Lengths must lie between 1 and
    ``capacity``. ``pieces`` is read twice, so it should be a written table. An
    empty table stays empty.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError("lengths must lie between 1 and the capacity")
    ranks, places, sequence = Counter(), [], 0
    for content, times in plan(counts, capacity):
        at = 0
        for n in content:
            places.append((n, ranks[n], sequence, at))
            ranks[n] += times
            at += n
        sequence += times
    places.sort()
    lengths, first, sequences, offsets = (np.array(c, "int64") for c in zip(*places, strict=True)) if places else [np.zeros(0, "int64")] * 4
    bounds = (lengths << 48) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(bounds, (size.to_numpy("int64") << 48) + rank.to_numpy("int64"), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy("int64") - first[at], "offset": offsets[at]})

    numbered = number_rows(pieces, [length], key, "_rank", buckets=64)
    return numbered.withColumn("_place", place(F.col(length), F.col("_rank"))).withColumns(
        {"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")}).drop("_rank", "_place")


def pack_documents(
    documents: DataFrame, key: str, text: str, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = False
) -> DataFrame:
    """Tokenise, cut and pack whole documents; a null text counts as empty and still has its end id."""
    pieces = materialise(tokenise_pieces(documents, key, text, tokenizer, end_id, capacity, keep_ids), "pieces")
    return pack(pieces, [key, "piece"], "length", capacity)
