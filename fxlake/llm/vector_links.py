"""Near-duplicate vectors, retrieved by the order of their nearest reference points.

Every vector is described by the reference points (pivots) nearest to it, in
order. An inverted list per pivot holds the vectors that have it; vectors that
share enough pivots are compared exactly. Equal vectors are one node from the
start, and long lists are compared in blocks that return counts and ties.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.graph import LINKS, blocks, classes
from fxlake.llm.linking import allowed, smallest_linked
from fxlake.llm.tables import in_sample, materialise

#: Vectors per chunk of a list that is compared in blocks.
CHUNK = 512
#: Similarities of vectors to pivots that a task holds at a time.
CELLS = 1 << 20


def matrix(vectors, width: int) -> np.ndarray:
    """Unit vectors in double precision; shorter ones count as padded with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v[:width]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def thin(vectors: np.ndarray, similarity: float) -> np.ndarray:
    """The unit vectors that are less similar than this to every one kept before them."""
    kept, n = np.zeros_like(vectors), 0
    for at in range(0, len(vectors), 512):
        part = vectors[at:at + 512]
        part = part[(kept[:n] @ part.T).max(0, initial=-1) < similarity]
        before = n
        for v in part:
            if (kept[before:n] @ v).max(initial=-1) < similarity:
                kept[n] = v
                n += 1
    return kept[:n]


def permutation(pivots: np.ndarray, length: int):
    """A function of a vector column: the numbers of the nearest pivots, nearest first."""
    rows = max(1, CELLS // len(pivots))
    length = min(length, len(pivots))

    @F.pandas_udf("array<int>")
    def run(vectors: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(vectors), rows):
            far = -(matrix(vectors.iloc[at:at + rows], pivots.shape[1]) @ pivots.T)
            nearest = np.sort(np.argpartition(far, length - 1, axis=1)[:, :length], axis=1)
            order = np.argsort(np.take_along_axis(far, nearest, 1), axis=1, kind="stable")
            out += list(np.take_along_axis(nearest, order, 1).astype("i4"))
        return pd.Series(out, dtype=object)

    return run


def compare(vectors: np.ndarray, orders: np.ndarray, pivot: int, chunk: np.ndarray, similarity: float, shared: int) -> np.ndarray:
    """Which vectors of a pivot's list link; a pair counts in the list of its first shared pivot only."""
    _, column = np.unique(orders, return_inverse=True)
    column = column.reshape(orders.shape)
    has = np.zeros((len(vectors), column.max() + 1), "f4")
    np.put_along_axis(has, column, 1, axis=1)
    earlier = np.zeros_like(has)
    np.put_along_axis(earlier, column, (orders < pivot).astype("f4"), axis=1)
    linked = (has @ has.T >= shared) & (earlier @ earlier.T == 0) & (vectors @ vectors.T >= similarity)
    return allowed(linked, chunk)


def similar_vectors(
    table: DataFrame, key: str, vector: str, label: str,
    similarity: float = 0.98, length: int = 8, shared: int = 2, max_pivots: int = 65_536,
) -> DataFrame:
    """Per row: key, ``class_id`` (the smallest key its links lead to) and ``n_links`` (rows linked directly).

    Rows link when their labels are equal and not null and the cosine of their
    vectors is at least ``similarity``. Null, zero and empty vectors and those with
    null or non-finite components link with nothing, nor do rows without a label.
    Repeated rows count as copies; rows without a key are left out. The number of
    pivots is four times the square root of the rows, so lists stay short. ``max_pivots``
    bounds what every worker holds (32 MB at 64 dimensions) and is reached at 270 million
    distinct vectors; beyond that lists get longer, and are still compared whole.
    Pivots are kept apart: among many inside one dense group, chance would decide which
    are nearest to a vector, and linked vectors would share too few.
    """
    usable = F.col("label").isNotNull() & F.expr(
        "vector is not null and exists(vector, x -> x != 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = table.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
    ).withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector")))
    nodes = materialise(rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("key").alias("first"), F.min("label").alias("label"),
        F.min("vector").alias("vector")), "vectors")
    total = nodes.count()
    wanted = min(max_pivots, max(64, int(4 * math.sqrt(total))))
    chosen = [r[0] for r in nodes.where(in_sample(F.col("node"), wanted, total)).orderBy("node").select("vector").collect()]
    pivots = matrix(chosen, max(map(len, chosen), default=1)) if chosen else np.eye(1)
    pivots = thin(pivots, 2 * similarity**2 - 1)  # twice the angle of a link
    width = pivots.shape[1]

    lists = materialise(nodes.withColumn("pivots", permutation(pivots, length)(F.col("vector"))), "pivot-orders")
    entries = lists.select(
        "label", F.explode("pivots").alias("pivot"), "node", "copies", F.lit(1).alias("one"))
    placed = blocks(entries, ["label", "pivot"], "node", "one", CHUNK).join(lists.select("node", "vector", "pivots"), "node")
    enough = min(shared, len(pivots))

    def run(group: pa.Table) -> pa.Table:
        frame = group.to_pandas()
        ids = frame["node"].to_numpy("int64")
        linked = compare(matrix(frame["vector"], max(width, frame["vector"].map(len).max())), np.stack(frame["pivots"].to_list()), int(frame["pivot"].iloc[0]),
                         frame["chunk"].to_numpy(), similarity, enough)
        return pa.table({"node": ids, "links": (linked @ frame["copies"].to_numpy("f8")).astype("i8"),
                         "root": smallest_linked(ids, linked)})

    found = materialise(placed.groupBy("label", "pivot", "block").applyInArrow(run, LINKS).where("links > 0"), "links")
    linked = rows.where("node is not null").select("key", "node").join(classes(nodes, found), "node")
    return linked.select("key", "class_id", "n_links").union(
        rows.where("node is null").select("key", "key", F.lit(0).cast("long"))).withColumnRenamed("key", key)
