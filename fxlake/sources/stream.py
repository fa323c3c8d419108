"""Landed tables read as streams of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def landing_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType,
    max_bytes_per_trigger: int = 64 * 2**30,
) -> DataFrame:
    """Stream the files of table ``name`` in ``tables_dir`` as they land.

    A table is stored either as a folder ``<name>.parquet/`` of part files or
    as a single file ``<name>.parquet``; the stream watches ``tables_dir`` and
    picks up every file named after the table.  The checkpointed file log of
    the file source makes each landed file count exactly once across stops
    and restarts.  A backlog is read oldest file first, in micro-batches of about
    ``max_bytes_per_trigger``.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
