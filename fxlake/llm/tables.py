"""Shared helpers: table access, written intermediate results, samples and row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.session import new_work_dir

SAMPLE_STEPS = 1_000_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: later stages read the written table, so a lost executor
    costs one read instead of a recomputation.
    """
    return materialise_at(df, purpose)[0]


def materialise_at(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """As ``materialise``, with the folder of the Parquet files."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def in_sample(key: Column, rows: int, total: int) -> Column:
    """Keeps about ``rows`` of ``total`` rows, chosen by a hash of their key.

    The choice depends on the keys alone, needs no sort and no shuffle, and can
    be applied to several tables that share the key.
    """
    share = min(1.0, rows / max(total, 1))
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(SAMPLE_STEPS)) < int(share * SAMPLE_STEPS)


def number_rows(df: DataFrame, group: list[str], order: list[str], name: str, buckets: int = 256) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each group, in no stated order.

    A group is split into ``buckets`` by a hash of the order columns. Buckets are
    counted first, so that no task sorts a whole group: a row's number is the
    size of the buckets before its own plus its place within it. The table of
    counts has at most ``groups * buckets`` rows and is broadcast.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    by_group = ", ".join(f"`{c}`" for c in group)
    before = (
        keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.expr(
            f"coalesce(sum(_rows) over (partition by {by_group} order by _bucket"
            " rows between unbounded preceding and 1 preceding), 0)"))
        .select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_bucket").alias("_b"), "_before")
    )
    place = F.expr(f"row_number() over (partition by {by_group}, _bucket order by {', '.join(f'`{c}`' for c in order)}) - 1")
    same = F.col("_bucket") == F.col("_b")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return (
        keyed.withColumn("_place", place).join(F.broadcast(before), same)
        .withColumn(name, (F.col("_before") + F.col("_place")).cast("long"))
        .drop("_bucket", "_b", "_before", "_place", *[f"_g{i}" for i in range(len(group))])
    )
