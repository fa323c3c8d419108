"""Reading the landed and warehouse tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables with its declared schema.

    Columns are selected and cast to the declared types so that every job sees
    the same types whatever writer produced the files; Catalyst still prunes
    unused columns and pushes filters into the Parquet scan.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


#: Raw payload tables: parsing them is CPU-heavy per row.
PAYLOAD_TABLES = ("rate_envelopes", "history_payloads", "name_payloads", "rate_responses")


def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism.

    Parsing a raw payload costs far more than reading it, and a small landing
    table stored as one file arrives as a single partition.  Such input is
    redistributed round-robin so that all cores share the parsing; input that
    already has enough partitions is returned unchanged (no shuffle).
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_payload_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw payload table, spread for parsing (see :func:`spread_rows`)."""
    return spread_rows(read_table(spark, tables_dir, name))
