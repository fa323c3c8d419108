"""Groups of linked nodes, and comparison of large groups in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.tables import materialise


#: What the comparison of a block returns per row: documents linked, and the smallest node reached.
LINKS = "node long, links long, root long"


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of ``edges`` (a, b: long).

    Alternates large-star and small-star steps (Kiveris et al., 2014) until no
    edge changes: every node is then tied to the smallest of its group. Only
    minima per node are gathered, never the neighbours of a node. Edges of a node
    with itself are left out; without edges the result is empty.
    """
    current = materialise(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (now := current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        current = materialise(
            small.select("b", "m").where("b != m").union(least.select("a", "m")).toDF("a", "b").distinct(), "edges")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def blocks(rows: DataFrame, group: list[str], node: str, weight: str, limit: int) -> DataFrame:
    """Copy rows so that every two rows of a group meet in exactly one block of at most about ``2 * limit`` weight.

    A group is split into chunks of about ``limit``; each pair of chunks is a
    block. Adds ``block`` (two chunk numbers), ``chunk`` (the row's own) and
    ``single``, true where the group has one chunk. Groups of one row are left out.
    """
    sizes = rows.groupBy(*group).agg(F.sum(weight).alias("_total"), F.count("*").alias("_rows")).where("_rows > 1")
    chunks = F.ceil(F.col("_total") / limit).cast("int")
    return (
        rows.join(sizes, group).withColumn("_chunks", chunks)
        .withColumn("chunk", F.pmod(F.xxhash64(node, F.lit("chunk")), F.col("_chunks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
        .withColumn("block", F.struct(F.least("chunk", "_other").alias("i"), F.greatest("chunk", "_other").alias("j")))
        .withColumn("single", F.col("_chunks") == 1)
        .drop("_total", "_rows", "_chunks", "_other")
    )


def classes(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """Per node: ``class_id``, the smallest key in its component, and ``n_links``, copies of its own included.

    ``nodes`` has ``node``, ``copies`` and ``first`` (their smallest key),
    ``found`` what the blocks returned.
    """
    grouped = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("node", "copies", "first").join(links, "node", "left").join(grouped, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("class_id"))
    return named.join(smallest, "component").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"))
