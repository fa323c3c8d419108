"""Hard negatives for anchor vectors: rows of another label that score nearly as high as a positive.

Scores are exact inner products of whole-numbered vectors, by the method of the Four
Russians. For every eight components of an anchor a table holds the sums of all their
subsets. A candidate is cut into bit planes; eight bits of a plane are one byte and
the index into a table. Adding what the bytes look up, plane by plane with a shift
between them, gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm import files
from fxlake.llm.tables import materialise, materialise_at

#: Components that one table covers.
GROUP = 8
#: Anchors and candidates that are scored at a time.
ANCHORS, CANDIDATES = 256, 512
#: Whole numbers of more bits are refused: their sums might not fit.
MOST_BITS = 28


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Per row, plane and group of eight components a byte; the first plane is that of the sign (two's complement)."""
    planes = max(1, int(max(vectors.max(initial=0), -1 - vectors.min(initial=0))).bit_length() + 1)
    shifts = np.arange(planes - 1, -1, -1)
    return np.stack([np.packbits((vectors >> shift & 1).astype(bool), axis=1, bitorder="little") for shift in shifts], axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per group and byte the sums of the components that the byte's bits choose, for every anchor."""
    padded = np.zeros((len(anchors), -(-anchors.shape[1] // GROUP) * GROUP), "i8")
    padded[:, :anchors.shape[1]] = anchors
    groups = padded.reshape(len(anchors), -1, GROUP).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 1 << GROUP, len(anchors)), "i8")
    for bit in range(GROUP):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The inner products of all candidates (rows) and anchors (columns)."""
    total = np.zeros((len(planes), sums.shape[2]), "i8")
    found = np.empty_like(total)
    for plane in range(planes.shape[1]):
        total <<= 1
        for group in range(planes.shape[2]):
            np.take(sums[group], planes[:, plane, group], axis=0, out=found, mode="clip")
            total += found
        if plane == 0:  # the sign counts against the rest
            np.negative(total, out=total)
    return total


def highest(anchor: np.ndarray, key: np.ndarray, score: np.ndarray, tops: np.ndarray, share: int, count: int) -> tuple:
    """For every anchor and top the first ``count`` hits with at most that score and at least ``share`` percent of it.

    Higher scores come first, then smaller keys. ``tops`` has a row per anchor, highest
    first; of equal ones only the first counts.
    Returns the numbers of the hits, and of the tops they belong to.
    """
    order = np.lexsort((key, -score, anchor))
    anchor, score = anchor[order], score[order]
    hits, owners = [], []
    bounds = np.searchsorted(anchor, np.arange(len(tops) + 1))
    for a, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if begin == end:
            continue
        falling = -score[begin:end]
        first = np.searchsorted(falling, -tops[a], "left")
        for t, at in enumerate(first):
            if t and tops[a, t] == tops[a, t - 1]:
                continue
            chosen = np.arange(at, min(at + count, end - begin))
            if share:
                chosen = chosen[-100 * falling[chosen] >= share * tops[a, t]]
            hits.append(begin + chosen)
            owners.append(np.full(len(chosen), t))
    none = np.zeros(0, "i8")
    return order[np.concatenate([none, *hits])], np.concatenate([none, *owners])


class Part:
    """The candidates of one task, as bit planes."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        keys, labels, self.blocks = [], [], []
        for batch in batches:
            if batch.num_rows:
                keys.append(batch.column(0).to_numpy())
                labels.append(batch.column(1).to_numpy())
                vectors = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
                for at in range(0, len(vectors), CANDIDATES):
                    rows = slice(at, at + CANDIDATES)
                    self.blocks.append((keys[-1][rows], labels[-1][rows], bit_planes(vectors[rows])))

    def search(self, anchors: dict, same_label: bool, share: int, count: int) -> tuple:
        """The best candidates of a block of anchors below each of their tops: anchor, top, key, score."""
        sums, tops = subset_sums(anchors["vectors"]), anchors["tops"]
        held = [np.zeros(0, "i8")] * 3
        # What scores lower than this is no hit: below the share, or behind enough others.
        least = np.full(len(tops), np.iinfo("i8").min) if not share else -(-share * tops.min(axis=1) // 100)
        for at in range(0, len(self.blocks), 8):
            parts = [held]
            for keys, labels, planes in self.blocks[at:at + 8]:
                found = scores(sums, planes)
                hit = (labels[:, None] == anchors["labels"]) == same_label
                hit &= (found >= least) & (found <= tops.max(axis=1)) & (keys[:, None] != anchors["keys"])
                row, column = np.nonzero(hit)
                parts.append([column, keys[row], found[row, column]])
            merged = [np.concatenate(x) for x in zip(*parts, strict=True)]
            chosen = np.unique(highest(*merged, tops, share, count)[0])
            held = [x[chosen] for x in merged]
            if not share:
                full = np.bincount(held[0], minlength=len(tops)) >= count
                lowest = np.full(len(tops), np.iinfo("i8").max)
                np.minimum.at(lowest, held[0], held[2])
                least = np.where(full, lowest, least)
        hits, top = highest(*held, tops, share, count)
        return held[0][hits], top, held[1][hits], held[2][hits]


def search(candidates: DataFrame, folder: str, same_label: bool, share: int, count: int) -> DataFrame:
    """Every part of the candidates against all anchors in the Parquet files of ``folder``: anchor, top, key, score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = Part(batches)
        for path in files.listed(folder, ".parquet") if part.blocks else []:
            with files.open_ranges(path) as source:
                for batch in pq.ParquetFile(source).iter_batches(ANCHORS):
                    keys, labels, vectors, tops = (batch.column(n) for n in ("key", "label", "vector", "tops"))
                    tops = tops.flatten().to_numpy().reshape(batch.num_rows, -1)
                    anchors = {"keys": keys.to_numpy(), "labels": labels.to_numpy(), "tops": tops,
                               "vectors": vectors.flatten().to_numpy().reshape(batch.num_rows, -1)}
                    anchor, top, key, score = part.search(anchors, same_label, share, count)
                    yield pa.record_batch({"anchor": anchors["keys"][anchor], "top": tops[anchor, top], "key": key, "score": score})

    return candidates.mapInArrow(run, "anchor long, top long, key long, score long")


def first_of(found: DataFrame, group: str, count: int) -> DataFrame:
    """The first ``count`` rows of each group over all parts, numbered by ``place``."""
    return found.withColumn("place", F.expr(
        f"row_number() over (partition by {group} order by score desc, key)")).where(F.col("place") <= count)


def hard_negatives(
    table: DataFrame, key: str, vector: str, label: str, is_anchor: Column,
    scale: int = 256, positives: int = 5, negatives: int = 5, share: int = 80,
) -> DataFrame:
    """Per anchor, positive and place: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Components are multiplied by ``scale`` and rounded down. An anchor's positives
    are the ``positives`` other rows of its label that score highest with it. The
    negatives of a positive are the first ``negatives`` rows of other labels that
    score at most as high, and at least ``share`` percent as high. Smaller keys
    come first among equal scores.

    Rows without key or label, without a vector, and with null or non-finite
    components take no part. Of rows that repeat a key the first by label and
    vector counts. Shorter vectors count as padded with zeros. An anchor without
    other rows of its label, or without rows in the range, gives none, and so does
    an empty table. Scaled components of ``MOST_BITS`` bits or more are an error.
    """
    usable = F.expr("vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = table.select(
        F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"), is_anchor.alias("anchor")
    ).where(F.col("key").isNotNull() & F.col("label").isNotNull() & usable)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    whole = F.transform("vector", lambda x: F.when(
        F.abs(x * scale) < 1 << MOST_BITS - 1, F.floor(x * scale)).otherwise(F.raise_error(F.lit("a component is too large"))))
    padded = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    candidates = materialise(
        rows.select("key", F.struct("label", padded.alias("vector"), "anchor").alias("row"))
        .groupBy("key").agg(F.min("row").alias("row")).select("key", "row.*"), "candidates")

    anchors = candidates.where("anchor").drop("anchor")
    highest_score = F.array(F.lit(np.iinfo("i8").max).cast("long"))
    _, folder = materialise_at(anchors.withColumn("tops", highest_score), "anchors")
    best = materialise(first_of(search(candidates.drop("anchor"), folder, True, 0, positives), "anchor", positives), "positives")

    tops = best.groupBy("anchor").agg(F.sort_array(F.collect_list("score"), asc=False).alias("tops"))
    filled = F.concat("tops", F.array_repeat(F.element_at("tops", -1), F.lit(positives) - F.size("tops")))
    _, folder = materialise_at(anchors.join(tops.select(F.col("anchor").alias("key"), filled.alias("tops")), "key"), "anchors")
    near = first_of(search(candidates.drop("anchor"), folder, False, share, negatives), "anchor, top", negatives)
    return best.select("anchor", F.col("key").alias("positive_id"), F.col("score").alias("top")).join(
        near.select("anchor", "top", "place", "key", "score"), ["anchor", "top"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").cast("int").alias("rank"),
        F.col("key").alias("negative_id"), F.col("top").alias("positive_score"), F.col("score").alias("negative_score"))
