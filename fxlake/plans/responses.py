"""Queries over backfill requests and captured rate-service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import responses as ops
from fxlake.operators.observations import latest_per_key
from fxlake.session import configure
from fxlake.sources.tables import read_payload_table, read_table

BACKFILL_CALENDAR_SQL = """
SELECT range_id, base_currency, CAST(d AS DATE) AS request_date
FROM (SELECT DISTINCT range_id, base_currency, start_date, end_date FROM backfill_ranges
      WHERE end_date IS NOT NULL AND start_date <= end_date) r,
     unnest(generate_series(start_date::TIMESTAMP, end_date::TIMESTAMP, INTERVAL 1 DAY)) AS t(d)
"""


#: Calendar date written in each response's HTTP date header (GMT or UTC, any case).
PARSE_RESPONSE_DATES_SQL = r"""
SELECT response_id, d IS NOT NULL AS header_valid, d AS header_date
FROM (SELECT response_id,
             CAST(try_strptime(regexp_extract(date_header,
               '^(?:mon|tue|wed|thu|fri|sat|sun), (\d{1,2} [a-z]{3} \d{4} \d{1,2}:\d{1,2}:\d{1,2}) (?:gmt|utc)$',
               1, 'i'), '%d %b %Y %H:%M:%S') AS DATE) AS d
      FROM rate_responses)
"""

#: Responses per feed, status and capture year; bodies that are objects with an object ``data``.
RESPONSE_STATUS_SUMMARY_SQL = """
SELECT feed, status_code, CAST(year(captured_at) AS INTEGER) AS year, count(*) AS n_responses,
       count(*) FILTER (WHERE json_valid(value) AND json_type(value) = 'OBJECT'
                        AND json_type(value, '$.data') = 'OBJECT') AS n_with_data,
       count(*) FILTER (WHERE date_header IS NULL) AS n_no_header
FROM rate_responses GROUP BY 1, 2, 3
"""


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def _p(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_payload_table(spark, tables_dir, name)


def backfill_calendar(spark, tables_dir):
    """One row per requested day of each distinct backfill range."""
    return ops.backfill_calendar(_t(spark, tables_dir, "backfill_ranges"))


def backfill_coverage(spark, tables_dir):
    """Per backfill request: days with a usable response, only errors, or nothing."""
    return ops.backfill_coverage(
        _t(spark, tables_dir, "backfill_ranges"), _p(spark, tables_dir, "rate_responses")
    ).select("range_id", "base_currency", "n_days", "n_ok", "n_error", "n_missing", "complete")


def backfill_retry_dates(spark, tables_dir):
    """Requested days still lacking a usable response."""
    return ops.backfill_retry_dates(
        _t(spark, tables_dir, "backfill_ranges"), _p(spark, tables_dir, "rate_responses")
    )


def bundle_responses_by_date(spark, tables_dir):
    """One bundle document per backfill range, request date -> response body."""
    return ops.bundle_responses_by_date(_p(spark, tables_dir, "rate_responses"))


def response_status_summary(spark, tables_dir):
    """Responses per feed, status and capture year, with data and header counts."""
    return ops.response_status_summary(_p(spark, tables_dir, "rate_responses"))


def wrap_rate_envelope(spark, tables_dir):
    """Every captured latest-rates response as the daily envelope the loader reads."""
    return ops.wrap_rate_envelopes(_p(spark, tables_dir, "rate_responses"))


def parse_response_dates(spark, tables_dir):
    """Calendar date written in each response's HTTP date header, and whether it parses."""
    return ops.parse_response_dates(_p(spark, tables_dir, "rate_responses"))


def export_payloads(rates: DataFrame) -> DataFrame:
    """Current rates of each base currency encoded as one history payload document.

    Rates are first reduced to one current row per key; entries are then
    nested per (base, date) and per base in two aggregations, so no group
    holds more than one base's calendar of current rates.
    """
    cur = latest_per_key(rates, positive_only=False)
    per_day = cur.groupBy("base_currency", "currency_date").agg(
        F.map_from_entries(F.collect_list(F.struct("foreign_currency", "exchange_rate"))).alias(
            "codes"
        ),
        F.count(F.lit(1)).alias("n"),
    )
    per_base = per_day.groupBy("base_currency").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.date_format("currency_date", "yyyy-MM-dd"), F.col("codes")))
        ).alias("data"),
        F.sum("n").alias("n_rates"),
    )
    return per_base.select(
        "base_currency",
        F.col("n_rates").cast("bigint").alias("n_rates"),
        F.to_json(F.struct("data")).alias("payload"),
    )


def export_history_payloads(spark, tables_dir):
    """One history payload per base currency with its current rates."""
    return export_payloads(_t(spark, tables_dir, "fx_rates"))
