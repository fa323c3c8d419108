"""Passages of benchmark items in documents, found by spaced seeds.

A mask names the positions of a run of words that must agree; the others may
differ. The hash of a run under a mask is a seed. Spark joins the seeds of
documents with those of the items; around a common seed, document and item are
compared word by word, and the longest stretch that agrees in enough of its
words counts when it is long enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.memory import keep_only
from fxlake.llm.tables import materialise
from fxlake.llm.words import CODES, codes, run_hashes

#: Positions that must agree: five words together, or five of seven with two left open.
#: Every stretch of 11 words or more with four fifths of them agreeing has such a run.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 2, 3, 4, 6))
#: Items of fewer words are also looked for by four words of five.
SHORT, SHORT_MASKS = 11, ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
#: Sums of shares may be off by this much.
ROUNDING = 1e-9
#: The filter of the items' seeds has 2 ** FILTER_BITS bits (16 MB), however many items there are.
FILTER_BITS = 27
#: Words whose seeds are computed at a time; a longer text is one part.
PART = 200_000
SEEDED = "id string, words binary, size int, runs array<struct<seed:long,place:int>>"
STRETCH = "start int, words int, agreeing int"


def seeds(words: np.ndarray, sizes: np.ndarray, masks: tuple) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For texts laid end to end, per mask: the seeds, the text of each, and its first word there."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    for number, mask in enumerate(masks):
        at = np.flatnonzero(text[:max(len(text) - mask[-1], 0)] == text[mask[-1]:])
        yield run_hashes(words, mask)[at] + np.uint64(number), text[at], at - first[text[at]]


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    """Ids and word codes of texts, about ``PART`` words at a time."""
    keep_only(CODES)
    for batch in batches:
        ids, words, held = [], [], 0
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(key.as_py())
            words.append(codes(text.as_py()))
            held += len(words[-1])
            if held >= PART:
                yield ids, words
                ids, words, held = [], [], 0
        if ids:
            yield ids, words


def seeded(texts: DataFrame, masks: tuple, wanted: Callable) -> DataFrame:
    """The texts (id, text) that have wanted seeds, with their word codes and those seeds.

    ``wanted`` makes, once per task, a function of seeds, the number of their mask and the
    sizes of their texts that tells which to keep.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = wanted()
        for ids, words in parts(batches):
            sizes = np.array([len(w) for w in words])
            found = []
            for number, (seed, text, place) in enumerate(seeds(np.concatenate(words), sizes, masks)):
                kept = keep(seed, number, sizes[text])
                found.append((seed[kept], text[kept], place[kept]))
            seed, text, place = map(np.concatenate, zip(*found, strict=True))
            order = np.argsort(text, kind="stable")
            counts = np.bincount(text, minlength=len(ids))
            rows = np.flatnonzero(counts)
            runs = pa.StructArray.from_arrays([pa.array(seed[order].view("i8")), pa.array(place[order].astype("i4"))], ["seed", "place"])
            yield pa.record_batch({
                "id": pa.array([ids[i] for i in rows], pa.string()),
                "words": pa.array([words[i].tobytes() for i in rows], pa.binary()),
                "size": pa.array(sizes[rows].astype("i4")),
                "runs": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts[rows])]).astype("i4")), runs)})

    return texts.mapInArrow(run, SEEDED)


def seeds_of_items() -> Callable:
    """Keeps every seed, those of the short masks only in short items."""
    return lambda seed, number, size: (size >= 5) & ((number < len(MASKS)) | (size < SHORT))


def filter_bits(seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the filter that stand for a seed."""
    last = np.uint64(2**FILTER_BITS - 1)
    return seed & last, (seed >> np.uint64(32)) & last


def seeds_in(items: DataFrame) -> Callable:
    """Keeps the seeds that some item may have: a Bloom filter, put together by Spark.

    What it lets through by mistake finds no partner in the join.
    """
    last = 2**FILTER_BITS - 1
    bits = items.select(F.explode("runs.seed").alias("seed")).select(
        F.explode(F.expr(f"array(seed & {last}, shiftright(seed, 32) & {last})")).alias("bit"))
    rows = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("set")).toPandas()
    at, values = rows["at"].to_numpy("i8"), rows["set"].to_numpy("i8").view("u8")

    def wanted():
        table = np.zeros(2**FILTER_BITS // 64, "u8")
        table[at] = values
        has = lambda bit: (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1

        def keep(seed: np.ndarray, number: int, size: np.ndarray) -> np.ndarray:
            one, other = filter_bits(seed)
            kept = has(one)
            kept[kept] = has(other[kept])
            return kept

        return keep

    return wanted


def stretch(document: np.ndarray, item: np.ndarray, shift: int, min_words: int, agreement: float) -> tuple[int, int, int] | None:
    """First word, words and agreeing words of the longest stretch with enough agreeing ones.

    Item word 0 lies at document word ``shift``. Differing words at the ends of
    the stretch are left out as far as the least length allows.
    """
    begin = max(0, -shift)
    end = min(len(item), len(document) - shift)
    same = document[begin + shift:end + shift] == item[begin:end]
    least = min(min_words, len(item))
    if len(same) < least or np.count_nonzero(same) < agreement * least - ROUNDING:
        return None
    # A stretch agrees in enough words when this sum is no lower at its end than at its start.
    worth = np.concatenate([[0.0], np.cumsum(same - agreement)])
    highest_after = np.maximum.accumulate(worth[::-1])[::-1]
    ends = np.searchsorted(-highest_after, ROUNDING - worth, "right") - 1
    lengths = ends - np.arange(len(ends))
    longest = np.flatnonzero(lengths == lengths.max())
    first = int(longest[np.argmax(worth[ends[longest]] - worth[longest])])
    last = int(ends[first])
    if last - first < least:
        return None
    agreeing = first + np.flatnonzero(same[first:last])
    last = max(int(agreeing[-1]) + 1, first + least)
    first = min(int(agreeing[0]), last - least)
    return begin + shift + first, last - first, len(agreeing)


def compared(min_words: int, agreement: float):
    """``stretch`` over columns: the document's words from ``shift`` on (from 0 if negative), the item's, the shift."""

    @F.pandas_udf(STRETCH)
    def run(document: pd.Series, item: pd.Series, shift: pd.Series) -> pd.DataFrame:
        found = []
        for d, i, s in zip(document, item, shift, strict=True):
            got = stretch(np.frombuffer(d, "u8"), np.frombuffer(i, "u8"), min(s, 0), min_words, agreement)
            found.append((got[0] + max(s, 0), *got[1:]) if got else (-1, 0, 0))
        return pd.DataFrame(found, columns=["start", "words", "agreeing"])

    return run


def text_id(text: str):
    """How the result of ``benchmark_passages`` names a text."""
    return F.md5(F.col(text))


def benchmark_passages(
    documents: DataFrame, text: str, benchmark: DataFrame, item: str, item_text: str, min_words: int = 13, agreement: float = 0.8,
) -> DataFrame:
    """Per distinct text and item that share a passage: ``text_id``, ``item_id``, ``start``, ``words``, ``agreeing``.

    A passage has at least ``min_words`` words, or all of a shorter item, and
    agrees in at least ``agreement`` of them; of several in one text, that with the
    most agreeing words is given, the first of equals. ``start`` counts words from 0.
    Items of under five words have no seed and never match, nor do null or empty
    items and texts, or items without an id; repeated items count once. Join the
    result with the documents by ``text_id``: copies share their passages.

    Only documents with a seed of some item leave the first pass. Joins are left to
    Spark, which sends a side to all tasks only if it is small and splits frequent keys otherwise.
    """
    named = benchmark.where(F.col(item).isNotNull() & (F.length(item_text) > 0)).select(
        F.col(item).alias("item_id"), text_id(item_text).alias("item"), F.col(item_text).alias("text")).distinct()
    items = materialise(seeded(
        named.select("item", "text").distinct(), MASKS + SHORT_MASKS, seeds_of_items), "benchmark-seeds")
    shortest = items.agg(F.min("size")).first()[0]
    masks = MASKS if (shortest or SHORT) >= SHORT else MASKS + SHORT_MASKS
    hits = materialise(seeded(
        documents.where(F.length(text) > 0).select(text_id(text), text), masks, seeds_in(items)).dropDuplicates(["id"]), "seed-hits")

    sought = items.select(F.col("id").alias("item"), "size", F.explode("runs").alias("run")).select(
        "item", "size", "run.seed", F.col("run.place").alias("from"))
    places = hits.select("id", F.explode("runs").alias("run")).select("id", "run.seed", "run.place").join(sought, "seed").select(
        "id", "item", "size", (F.col("place") - F.col("from")).alias("shift")).distinct()
    cut = places.join(hits.select("id", "words"), "id").select("id", "item", "shift", F.expr(
        "substring(words, 8 * greatest(shift, 0) + 1, 8 * (size + least(shift, 0)))").alias("part"))
    found = cut.join(items.select(F.col("id").alias("item"), "words"), "item").select(
        "id", "item", compared(min_words, agreement)("part", "words", "shift").alias("found")).where("found.start >= 0")
    best = found.groupBy("id", "item").agg(F.expr("max_by(found, struct(found.agreeing, -found.start))").alias("found"))
    return best.join(named.select("item_id", "item"), "item").select(F.col("id").alias("text_id"), "item_id", "found.*")
