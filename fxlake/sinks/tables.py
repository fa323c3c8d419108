"""Tables in Spark's catalogue: created with a schema, appended to, replaced, and changed by partition.

A table's partitions are the folders below its location, so that Spark needs no list
of them (``spark.sql.hive.manageFilesourcePartitions`` is off, see
:mod:`fxlake.session`). Appends are Spark's own. A *replace* writes all rows into a
new folder and then moves the table's location there in one step: a job that fails
before leaves the table as it was, and earlier folders stay until they are deleted by
hand. A *partition overwrite* is Spark's dynamic one: each partition changes as a
whole, but readers may see some of them changed before others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def new_name(purpose: str) -> str:
    """A table name that no other run uses."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def create_table(
    spark: SparkSession, name: str, schema: T.StructType, partition_by: list[str] | None = None, folder: str | None = None
) -> None:
    """Create the table with exactly these columns unless it exists; its files go below ``folder``, or the warehouse."""
    folder = folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {parts} LOCATION '{_new_folder(folder)}'")


def _new_folder(parent: str) -> str:
    return f"{parent.rstrip('/')}/{uuid.uuid4().hex[:12]}"


def _location(spark: SparkSession, name: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def _laid_out(df: DataFrame, name: str, cluster_by: list[str] | None):
    """A writer of the table's columns, and its partition columns.

    Rows are range-partitioned on the partition columns, then the clustering
    columns: each task writes a few neighbouring partitions, so file counts stay
    near one per partition, while a very large one (a bulk load) is split across
    several tasks by the sampled ranges.
    """
    spark = df.sparkSession
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spark.table(name).schema])
    if partitions:
        keys = [*partitions, *(cluster_by or [])]
        rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return rows.write.partitionBy(*partitions)


def append_table(df: DataFrame, name: str, cluster_by: list[str] | None = None) -> None:
    """Append the rows of ``df``, repeated ones too."""
    spark = df.sparkSession
    _laid_out(df, name, cluster_by).mode("append").parquet(_location(spark, name))
    spark.catalog.refreshTable(name)


def replace_table(df: DataFrame, name: str, cluster_by: list[str] | None = None) -> None:
    """Replace all rows by those of ``df``, which may be read from the table itself."""
    spark = df.sparkSession
    folder = _new_folder(_location(spark, name).rpartition("/")[0])
    _laid_out(df, name, cluster_by).parquet(folder)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")


def overwrite_partitions(df: DataFrame, name: str, cluster_by: list[str] | None = None) -> None:
    """Replace only the partitions that ``df`` has rows for, which may be read from the table itself."""
    spark = df.sparkSession
    _laid_out(df, name, cluster_by).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(_location(spark, name))
    spark.catalog.refreshTable(name)


def write_quarantine(df: DataFrame, root: str, run_id: str | None = None) -> str:
    """Append rejected input rows under ``<root>/run=<run id>``; returns that folder."""
    run_id = run_id or uuid.uuid4().hex[:12]
    path = f"{root.rstrip('/')}/run={run_id}"
    df.write.mode("append").parquet(path)
    return path
