"""Data-quality checks of the rate table and the currency dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def dimension_key_issues(currencies: DataFrame) -> DataFrame:
    """Dimension keys that are repeated, untrimmed, not upper case, inconsistent or unnamed."""
    code = F.col("currency_code")
    n_same = F.count(F.lit(1)).over(Window.partitionBy("currency_code"))
    issues = F.array(
        F.when(F.col("_n_same") > 1, F.lit("duplicate_key")),
        F.when(code != F.trim(code, F.lit(" \t\n\r\f\u000b")), F.lit("untrimmed_key")),
        F.when(code != F.upper(code), F.lit("not_upper_case")),
        F.when(F.col("code").isNull() | (F.col("code") != code), F.lit("code_mismatch")),
        F.when(F.col("name").isNull(), F.lit("null_name")),
    )
    return (
        currencies.withColumn("_n_same", n_same)
        .select("currency_code", F.explode(F.array_compact(issues)).alias("issue"))
        .groupBy("currency_code", "issue")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def unmatched_currency_codes(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Foreign codes of the rate table without a dimension row (exact comparison)."""
    per_code = rates.groupBy("foreign_currency").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("base_currency").alias("n_bases"),
        F.min("currency_date").alias("first_date"),
        F.max("currency_date").alias("last_date"),
    )
    codes = currencies.select("currency_code").distinct()
    return per_code.join(
        codes, per_code.foreign_currency == codes.currency_code, "left_anti"
    )


def orphan_dimension_codes(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Dimension rows whose code never occurs as a foreign currency (exact comparison)."""
    used = rates.select("foreign_currency").distinct()
    return currencies.join(used, currencies.currency_code == used.foreign_currency, "left_anti")


def rate_key_conflicts(rates: DataFrame) -> DataFrame:
    """Rate keys (uuid) whose non-null rates take more than one value."""
    return (
        rates.groupBy("uuid")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("exchange_rate").alias("n_rates"),
            F.count_distinct("base_currency").alias("n_bases"),
            F.min("exchange_rate").alias("min_rate"),
            F.max("exchange_rate").alias("max_rate"),
        )
        .where(F.col("n_rates") > 1)
    )


def rate_revisions(rates: DataFrame) -> DataFrame:
    """Keys whose rate was revised by a later load, with first and last versions."""
    key = ["base_currency", "foreign_currency", "currency_date"]
    first = F.min(F.struct("fetch_timestamp", "exchange_rate"))
    last = F.max(F.struct("fetch_timestamp", "exchange_rate"))
    agg = (
        rates.where(F.col("currency_date").isNotNull() & F.col("exchange_rate").isNotNull())
        .groupBy(*key)
        .agg(first.alias("f"), last.alias("l"), F.count_distinct("exchange_rate").alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )
    return agg.select(
        *key,
        F.col("f.exchange_rate").alias("first_rate"),
        F.col("f.fetch_timestamp").alias("first_fetch"),
        F.col("l.exchange_rate").alias("last_rate"),
        F.col("l.fetch_timestamp").alias("last_fetch"),
        "n_versions",
        F.when(
            F.col("f.exchange_rate") != 0,
            (F.col("l.exchange_rate") / F.col("f.exchange_rate") - 1) * 100,
        ).alias("change_pct"),
    )


def ingest_lag_bucket(lag) -> F.Column:
    return (
        F.when(lag < 0, "early")
        .when(lag == 0, "same_day")
        .when(lag <= 5, "1-5")
        .when(lag <= 30, "6-30")
        .when(lag <= 365, "31-365")
        .otherwise("over_365")
    )


def ingest_lag_profile(rates: DataFrame) -> DataFrame:
    lag = F.datediff("ingest_date", "currency_date")
    return (
        rates.where(F.col("currency_date").isNotNull())
        .select(
            F.year("ingest_date").cast("int").alias("ingest_year"),
            ingest_lag_bucket(lag).alias("bucket"),
            lag.alias("lag"),
            "base_currency",
            "foreign_currency",
        )
        .groupBy("ingest_year", "bucket")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("base_currency", "foreign_currency").alias("n_series"),
            F.max("lag").cast("int").alias("max_lag"),
        )
    )


#: Ingestion dates of bulk loads (initial backfill and the full re-load).
BULK_INGEST_DATES = ("2020-06-15", "2023-12-18")


def late_arrivals(rates: DataFrame, threshold_days: int = 5, bulk_dates=BULK_INGEST_DATES) -> DataFrame:
    lag = F.datediff("ingest_date", "currency_date")
    bulk = [F.lit(d).cast("date") for d in bulk_dates]
    return (
        rates.where(F.col("currency_date").isNotNull() & ~F.col("ingest_date").isin(bulk))
        .where(lag > threshold_days)
        .select(
            "uuid", "base_currency", "foreign_currency", "currency_date", "ingest_date",
            lag.cast("int").alias("lag_days"),
        )
    )


def ingest_partition_counts(rates: DataFrame) -> DataFrame:
    d = F.col("currency_date")
    return rates.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(
            F.when(d.isNotNull(), F.struct("base_currency", "foreign_currency", "currency_date"))
        ).alias("n_keys"),
        F.count_distinct("base_currency").alias("n_bases"),
        F.min(d).alias("min_currency_date"),
        F.max(d).alias("max_currency_date"),
        F.count(F.when(F.col("exchange_rate").isNull(), 1)).alias("n_null_rates"),
    )


def base_currency_activity(rates: DataFrame) -> DataFrame:
    d = F.col("currency_date")
    return rates.groupBy("base_currency").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("foreign_currency").alias("n_series"),
        F.count_distinct(F.when(d.isNotNull(), F.struct("foreign_currency", "currency_date"))).alias(
            "n_keys"
        ),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count_distinct(F.date_trunc("second", "fetch_timestamp")).alias("n_loads"),
    )


def enrich_with_names(obs: DataFrame, currencies: DataFrame) -> DataFrame:
    """Observations with the currency name attached; codes without a dimension row keep a null name."""
    names = currencies.groupBy("currency_code").agg(F.min("name").alias("name"))
    joined = obs.join(names, obs.foreign_currency == names.currency_code, "left")
    return joined.select(
        "base_currency", "foreign_currency", "currency_date", "exchange_rate", "name",
        F.col("currency_code").isNotNull().alias("matched"),
    )
