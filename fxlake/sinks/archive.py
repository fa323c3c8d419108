"""Raw payload archive in Hive-style date folders.

Two layouts are supported:

* **daily** - ``year=YYYY/month=MM/day=DD``: the last payload landed on each
  UTC day is kept; rerunning replaces only the day folders it touches
  (dynamic partition overwrite).  A small manifest under ``_manifest`` records
  which input row each day folder holds.
* **monthly** - ``year=YYYY/month=MM``: every non-blank payload is appended;
  a rerun appends again.

The archive day is taken from the archive clock (the landing time), never
from the payload's own date.  Folders are zero-padded; Spark reads the
partition values back as integers.  Sources are copied, never removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.text import is_blank

MANIFEST = "_manifest"
#: Ends a record of the monthly archive: the record separator sign, which JSON texts never hold, and a line end.
RECORD_END = "\x1e\n"


def archive_partition_columns(clock: Column | str, with_day: bool = True) -> list[Column]:
    """Zero-padded ``year``, ``month`` (and ``day``) text of the archive clock in UTC."""
    c = F.col(clock) if isinstance(clock, str) else clock
    cols = [
        F.date_format(c, "yyyy").alias("year"),
        F.date_format(c, "MM").alias("month"),
    ]
    if with_day:
        cols.append(F.date_format(c, "dd").alias("day"))
    return cols


def latest_per_archive_day(
    payloads: DataFrame, clock_col: str = "landed_at", id_col: str = "envelope_id"
) -> DataFrame:
    """The payload with the latest clock (ties: larger id) of each UTC day.

    One aggregation with map-side partial results, so a day with many copies
    never gathers its rows into one task.
    """
    day = F.to_date(F.col(clock_col))
    best = F.max(F.struct(F.col(clock_col).alias("t"), F.col(id_col).alias("id"), F.col("value")))
    return (
        payloads.groupBy(day.alias("archive_day"))
        .agg(best.alias("b"))
        .select(
            F.col("b.t").alias(clock_col),
            F.col("b.id").alias(id_col),
            F.col("b.value").alias("value"),
        )
    )


def archive_daily(
    payloads: DataFrame,
    archive_root: str,
    clock_col: str = "landed_at",
    id_col: str = "envelope_id",
) -> None:
    """Copy the last payload of each archive day into ``year=/month=/day=`` text folders."""
    chosen = latest_per_archive_day(payloads, clock_col, id_col).select(
        *archive_partition_columns(clock_col), id_col, clock_col, "value"
    )
    chosen = chosen.repartition("year", "month", "day")
    (
        chosen.select("year", "month", "day", "value")
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("year", "month", "day")
        .text(archive_root)
    )
    (
        chosen.select("year", "month", "day", id_col, clock_col)
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("year", "month", "day")
        .parquet(f"{archive_root.rstrip('/')}/{MANIFEST}")
    )


def read_daily_archive(spark: SparkSession, archive_root: str, id_col: str = "envelope_id") -> DataFrame:
    """Read the daily archive back: ``year, month, day, <id>, value``."""
    # One file holds one payload and the line end that the writer adds.
    text = spark.read.text(archive_root, wholetext=True).withColumn(
        "value", F.expr("left(value, length(value) - 1)")
    )
    manifest = spark.read.parquet(f"{archive_root.rstrip('/')}/{MANIFEST}")
    keys = ["year", "month", "day"]
    return (
        text.join(manifest.select(*keys, id_col), keys, "left")
        .select(
            *[F.col(k).cast("int").alias(k) for k in keys],
            F.col(id_col).cast("bigint").alias(id_col),
            "value",
        )
    )


def archive_monthly(payloads: DataFrame, archive_root: str, clock_col: str = "landed_at") -> None:
    """Append every non-blank payload under ``year=/month=`` text folders, in order of landing.

    Ranges of the landing time are written by one task each, so a month has as many
    files as its size needs.
    """
    rows = payloads.where(~is_blank("value")).select(
        *archive_partition_columns(clock_col, with_day=False), "value", F.col(clock_col).alias("_landed")
    )
    keys = ["year", "month", "_landed"]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_landed")
    ordered.write.mode("append").partitionBy("year", "month").text(archive_root, lineSep=RECORD_END)


def read_monthly_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """Read the monthly archive back, skipping blank lines: ``year, month, value``."""
    text = spark.read.text(archive_root, lineSep=RECORD_END)
    return text.where(~is_blank("value")).select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "value"
    )
