"""Approximate statistics and sampling of the rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_rate_quantiles(rates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the rate per foreign currency.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    shuffle carries summaries, not rates; the rank error is at most
    ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("exchange_rate", [0.5, 0.9], accuracy)
    return (
        rates.where(F.col("exchange_rate").isNotNull())
        .groupBy("foreign_currency")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select("foreign_currency", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_distinct_keys(rates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog estimates of distinct keys and series per ingestion date."""
    return rates.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("uuid", rsd).alias("approx_keys"),
        F.approx_count_distinct(F.concat_ws("\u0000", "base_currency", "foreign_currency"), rsd).alias(
            "approx_series"
        ),
    )


def heavy_hitters(rates: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Foreign currencies holding at least ``min_share`` of all rows.

    Counting per code is a hash aggregation with map-side partial counts, so
    the shuffle carries one row per code and task; the counts are exact.  The
    total is summed over the per-code counts (one row per code).
    """
    counts = rates.groupBy("foreign_currency").agg(F.count(F.lit(1)).alias("approx_count"))
    total = F.sum("approx_count").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .withColumn("share", F.col("approx_count") / F.col("_n"))
        .where(F.col("share") >= min_share)
        .select("foreign_currency", "approx_count", "share")
    )


def sample_per_currency(
    rates: DataFrame, row_id: list[str], fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Bernoulli sample: each row is kept independently with probability ``fraction``.

    Independent draws give every foreign currency (stratum) a sample of about
    ``fraction`` of its rows, without a shuffle.  A draw depends on the seed and
    the row's identity (``row_id``, dropped from the result) alone, so the sample
    does not change with the partitions.
    """
    steps = 1_000_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), *row_id), F.lit(steps))
    return rates.where(draw < int(fraction * steps)).drop(*row_id)
