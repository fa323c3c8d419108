"""Reducing the rate table to one current observation per series and date.

The rate table is append-only: reruns repeat rows, re-loads revise rates and
retries leave exact copies.  Analytics work on *observations*: one row per
``(base_currency, foreign_currency, currency_date)`` holding the most recently
fetched rate (ties: the later ``ingest_date``, then the larger rate).  Codes are
compared exactly as stored.

The reduction is a single aggregation on the full key.  Spark computes it
partially before the shuffle, so repeated loads of one key collapse map-side
and no key can concentrate the table in one task.  (The maximum of a struct
is planned as a sort-based aggregate, which spills instead of failing when a
task's keys do not fit in memory.)  After the reduction a
series holds at most one row per calendar day, which bounds every per-series
window used by the analytics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["base_currency", "foreign_currency"]
KEY = SERIES + ["currency_date"]


def latest_per_key(rates: DataFrame, positive_only: bool = True) -> DataFrame:
    """Latest row per base, foreign currency and date; all seven columns.

    ``positive_only`` keeps rates > 0 (the observations of the analytics);
    otherwise every non-null rate takes part.
    """
    valid = F.col("exchange_rate") > 0 if positive_only else F.col("exchange_rate").isNotNull()
    pick = F.max(
        F.struct(
            F.col("fetch_timestamp"),
            F.col("ingest_date"),
            F.col("exchange_rate"),
            F.col("uuid"),
        )
    )
    return (
        rates.where(F.col("currency_date").isNotNull() & valid)
        .groupBy(*KEY)
        .agg(pick.alias("w"))
        .select(
            F.col("w.uuid").alias("uuid"),
            F.col("w.fetch_timestamp").alias("fetch_timestamp"),
            "currency_date",
            "base_currency",
            "foreign_currency",
            F.col("w.exchange_rate").alias("exchange_rate"),
            F.col("w.ingest_date").alias("ingest_date"),
        )
    )


def observations(rates: DataFrame) -> DataFrame:
    """Observations: ``base_currency, foreign_currency, currency_date, exchange_rate``.

    Only the ordering columns enter the aggregate, so the scan reads five of
    the seven columns (``uuid``, the widest, is pruned).
    """
    pick = F.max(F.struct("fetch_timestamp", "ingest_date", "exchange_rate"))
    return (
        rates.where(F.col("currency_date").isNotNull() & (F.col("exchange_rate") > 0))
        .groupBy(*KEY)
        .agg(pick.alias("w"))
        .select(*KEY, F.col("w.exchange_rate").alias("exchange_rate"))
    )


def snapshot_as_of(rates: DataFrame, as_of) -> DataFrame:
    """The rate table as it stood after ingestion date ``as_of``, one current row per key.

    Rows ingested later play no part, even when older by ``currency_date``.
    The filter on ``ingest_date`` prunes partitions of a partitioned table.
    """
    return latest_per_key(
        rates.where(F.col("ingest_date") <= F.lit(as_of).cast("date")), positive_only=False
    )
