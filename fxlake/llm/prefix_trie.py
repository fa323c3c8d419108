"""The tree of all beginnings of conversations, with what shared beginnings save.

A beginning is known by a 128-bit digest of its turns. A count-min sketch over all
digests screens them first: where it counts one, the beginning belongs to a single
conversation, and its node is complete where it stands. Only beginnings that may be
shared are shuffled and grouped exactly.

Sums over subtrees need no walk through the tree. Of the conversations that share a
node the smallest stands for it, and it also stands for all its later nodes that it
shares. So each conversation has one place up to which others stand for its turns,
and a subtree's sums are sums over the conversations that pass through its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.tables import materialise

#: Turns of a conversation that one task orders, and keys that are joined into one text.
SPAN = 4096
#: Cells in each of the two rows of the sketch; one bit of each reaches the driver and the tasks.
CELLS = 1 << 27
#: Bits in one bitmap of Spark's bitmap functions.
PAGE = 32768
NODE = ["node_a", "node_b"]


def running(rows: DataFrame, group: str, order: list[str], span: Column, totals: dict[str, tuple[str, str]]) -> DataFrame:
    """Add running totals within each group in the given order, up to and including a row, and ``last``.

    ``totals`` names each with the sum or the exclusive or ("+" or "^") of a column.
    ``span`` rises with the order and cuts long groups, so that no task orders a
    whole one; what earlier spans hold is added to the later ones.
    """
    aggregate = {"+": "sum", "^": "bit_xor"}
    cut = rows.withColumn("_span", span)
    here = f"(partition by `{group}`, _span order by {', '.join(f'`{c}`' for c in order)}"
    inside = cut.selectExpr("*", f"lead(true) over {here}) is null as last", *[
        f"{aggregate[sign]}({column}) over {here} rows between unbounded preceding and current row) as {name}"
        for name, (sign, column) in totals.items()])
    spans = cut.groupBy(group, "_span").agg(*[F.expr(f"{aggregate[s]}({c})").alias(n) for n, (s, c) in totals.items()])
    by_span = f"over (partition by `{group}` order by _span"
    earlier = spans.selectExpr(
        f"`{group}`", "_span", f"lead(true) {by_span}) is not null as _more", f"lag(true) {by_span}) is not null as _later",
        *[f"{aggregate[s]}({n}) {by_span} rows between unbounded preceding and 1 preceding) as _{n}" for n, (s, _) in totals.items()],
    ).where("_more or _later").drop("_later")
    return inside.join(earlier, [group, "_span"], "left").select(
        *rows.columns, F.expr("last and not coalesce(_more, false)").alias("last"),
        *[F.expr(f"{n} {sign} coalesce(_{n}, 0L)").alias(n) for n, (sign, _) in totals.items()])


def number_turns(turns: DataFrame, conversation: str, turn: str, ties: list[str]) -> DataFrame:
    """Add ``depth``: 1 for a conversation's first turn, and so on; null turns come first, ``ties`` order equal ones."""
    counted = running(turns.withColumn("_one", F.lit(1).cast("long")), conversation, [turn, *ties],
                      F.coalesce(F.floor(F.col(turn) / SPAN), F.lit(-(1 << 62))), {"depth": ("+", "_one")})
    return counted.drop("_one", "last")


def beginnings(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every beginning of every conversation.

    ``conv``, ``depth``, digests of it and of the beginning one turn shorter, the
    code points ``before`` its last text and those ``through`` it, and whether it is
    all (``last``).
    """
    said = [F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))]
    hashed = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
        F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"),
        F.char_length(said[1]).cast("long").alias("length"))
    placed = number_turns(hashed, "conv", "turn", ["a", "b"]).select(
        "conv", "depth", "length", F.xxhash64("a", "depth").alias("a"), F.xxhash64("b", "depth").alias("b"))
    return running(
        placed, "conv", ["depth"], F.floor(F.col("depth") / SPAN),
        {"node_a": ("^", "a"), "node_b": ("^", "b"), "through": ("+", "length")}).select(
        "conv", "depth", *NODE, F.expr("node_a ^ a").alias("parent_a"), F.expr("node_b ^ b").alias("parent_b"),
        (F.col("through") - F.col("length")).alias("before"), "through", "last")


def crowded_cells(nodes: DataFrame, cells: int) -> np.ndarray:
    """A count-min sketch of the digests, reduced to what is asked of it: a bit per cell, set where it counts over one."""
    rows = [F.struct(F.lit(i).alias("row"), F.pmod(F.col(c), F.lit(cells)).alias("cell")) for i, c in enumerate(NODE)]
    crowded = nodes.select(F.explode(F.array(*rows)).alias("at")).groupBy("at.row", "at.cell").count().where("count > 1")
    pages = crowded.groupBy("row", F.floor(F.col("cell") / PAGE).alias("page")).agg(
        F.bitmap_construct_agg((F.col("cell") % PAGE).cast("long")).alias("bits"))
    bits = np.zeros((len(NODE), -(-cells // PAGE), PAGE // 8), "u1")
    for row, page, held in pages.toLocalIterator():
        bits[row, page] = np.frombuffer(held, "u1")
    return bits.reshape(len(NODE), -1)


def is_alone(crowded: np.ndarray, cells: int):
    """A function of a digest's two halves: whether the sketch proves that one conversation has it."""

    @F.pandas_udf("boolean")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        alone = np.zeros(len(a), bool)
        for row, half in enumerate((a, b)):
            cell = half.to_numpy("i8") % cells
            alone |= (crowded[row, cell >> 3] >> (cell & 7).astype("u1") & 1) == 0
        return pd.Series(alone)

    return run


def hash_keys(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the keys of ``conv`` in rising order, joined by commas.

    Keys are joined in spans first, which hold at most ``SPAN`` different ones; the
    spans of a node then pass through the hash one after the other.
    """
    joined = ends.groupBy(*NODE, F.floor(F.col("conv") / SPAN).alias("span")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_set("conv")), lambda c: c.cast("string")), ",").alias("keys"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, keys in zip(*(batch.column(n).to_pylist() for n in (*NODE, "keys")), strict=True):
                if (a, b) != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256(keys.encode())
                else:
                    digest.update(b"," + keys.encode())
            yield table(done)
        if node:
            yield table([(*node, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        a, b, digests = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], [*NODE, "ends"])

    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "span").select(*NODE, "keys").mapInArrow(
        run, "node_a long, node_b long, ends string")


def prefix_trie(
    turns: DataFrame, conversation: str, turn: str, role: str, text: str,
    conversations: DataFrame | None = None, cells: int = CELLS,
) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one on.

    ``conv_id`` (the smallest conversation that begins so), ``depth`` (turns),
    ``parent_conv_id`` (the same of the beginning one turn shorter; null at the top),
    ``n_convs``, ``n_children``, ``n_leaves`` (beginnings below it, or itself, that no
    conversation continues), ``saved_tokens`` (code points of all texts below it, its
    own last one included, that need not be stored again) and ``ends_sha256`` (of the
    conversations that end here).

    Turns follow the order of ``turn``, null first; repeated rows are turns of their
    own. Null roles and texts count as empty, and turns without a conversation are
    left out. ``conversations`` names all of them in the column ``conversation``, for
    those without a turn. Without any conversation there is no row.
    """
    known = turns if conversations is None else conversations
    zero = F.lit(0).cast("long")
    later = beginnings(turns, conversation, turn, role, text)
    begun = materialise(later, "beginnings")
    crowded = is_alone(crowded_cells(begun, cells), cells)
    marked = begun.withColumn("alone", crowded(*NODE)).withColumn(
        "parent_alone", (F.col("depth") > 1) & crowded("parent_a", "parent_b"))

    # The top: every conversation begins with no turn.
    silent = known.where(F.col(conversation).isNotNull()).select(F.col(conversation).cast("long").alias("conv")).distinct().join(
        begun.where("depth = 1").select("conv", F.lit(False).alias("silent")), "conv", "left")
    top = silent.select(
        "conv", zero.alias("depth"), *[zero.alias(c) for c in (*NODE, "parent_a", "parent_b", "before", "through")],
        F.coalesce("silent", F.lit(True)).alias("last"), F.lit(False).alias("alone"), F.lit(False).alias("parent_alone"))
    marked = materialise(marked.unionByName(top), "marked-beginnings")

    single = marked.where("alone")
    first_single = single.where("not parent_alone")
    shared = marked.where("not alone")
    nodes = materialise(shared.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.min("before").alias("before"), F.every("last").alias("leaf"), F.min("depth").alias("depth"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"), F.min("parent_alone").alias("parent_alone"),
    ), "shared-nodes")

    # Up to where other conversations stand for the turns of this one, and whether it stands for a leaf.
    own = (
        nodes.select("conv", F.col("before").alias("until"), "leaf")
        .union(first_single.select("conv", "before", F.lit(True)))
        .union(shared.where("last").select("conv", "through", F.lit(False)))
        .groupBy("conv").agg(F.min("until").alias("until"), F.max("leaf").alias("leaf")))
    passing = shared.join(own, "conv").select(
        *NODE, F.lit(1).alias("n"), F.col("leaf").cast("int").alias("leaf"),
        F.greatest(F.col("until") - F.col("before"), zero).alias("saved"), F.lit(0).alias("child"))
    below = nodes.where("depth > 0 and not parent_alone").select("parent_a", "parent_b").union(
        first_single.select("parent_a", "parent_b"))
    counts = passing.union(below.select("parent_a", "parent_b", F.lit(0), F.lit(0), zero, F.lit(1))).groupBy(*NODE).agg(
        *[F.sum(c).alias(c) for c in ("n", "leaf", "saved", "child")])

    none, one = F.sha2(F.lit("").cast("binary"), 256), F.sha2(F.col("conv").cast("string").cast("binary"), 256)
    columns = ["conv", "depth", "parent_a", "parent_b", "parent_alone", "n", "child", "leaf", "saved", "ends"]
    grouped = nodes.drop("leaf").join(counts, NODE).join(hash_keys(shared.where("last").select(*NODE, "conv")), NODE, "left").withColumn(
        "ends", F.coalesce("ends", none)).select(*columns)
    local = single.select(
        *columns[:5], F.lit(1).alias("n"), F.when(F.col("last"), 0).otherwise(1).alias("child"), F.lit(1).alias("leaf"),
        zero.alias("saved"), F.when(F.col("last"), one).otherwise(none).alias("ends"))
    # Below a single node the parent is the conversation's own.
    parents = nodes.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv").alias("parent"))
    looked_up = grouped.where("not parent_alone").union(local.where("not parent_alone")).join(parents, ["parent_a", "parent_b"], "left")
    own_parent = grouped.where("parent_alone").union(local.where("parent_alone")).withColumn("parent", F.col("conv"))
    return looked_up.select(*columns, "parent").union(own_parent).select(
        F.col("conv").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
        F.col("n").cast("long").alias("n_convs"), F.col("child").cast("long").alias("n_children"),
        F.col("leaf").cast("long").alias("n_leaves"), F.col("saved").cast("long").alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"))
