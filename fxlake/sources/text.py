"""Raw payload files: one document per line, or one document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_payload_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the text files, as ``value STRING``.

    Each line is expected to hold one JSON payload; blank lines are kept here
    and skipped by the loaders.
    """
    return spark.read.text(paths)


def scan_payload_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per file with its whole content, for documents spread over many lines.

    Returns ``path``, ``value`` and ``valid_utf8``; bytes that are not UTF-8 are
    replaced silently by the text reader, so the flag is computed from the raw
    bytes.
    """
    raw = spark.read.format("binaryFile").load(paths)
    return raw.select(
        F.col("path"),
        F.decode(F.col("content"), "UTF-8").alias("value"),
        F.is_valid_utf8(F.col("content").cast("string")).alias("valid_utf8"),
    )
