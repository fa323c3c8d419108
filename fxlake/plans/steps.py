"""Single pipeline steps run over whole tables.

Each load and report is a chain of small steps; these functions run one step
over the landed or warehouse tables so that it can be inspected, tested and
timed on its own.  They use the same operators as the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.functions.dates import http_date_to_date
from fxlake.functions.rounding import round_half_even_exact
from fxlake.operators import envelopes as env_ops
from fxlake.operators import history as hist_ops
from fxlake.operators import names as name_ops
from fxlake.operators.observations import latest_per_key
from fxlake.plans.loads import CLUSTER, PARTITION, RunClock
from fxlake.plans.reports import DEFAULT_CODES, DEFAULT_MONTH, DEFAULT_WINDOW, in_window
from fxlake.session import configure, new_work_dir
from fxlake.sinks.archive import archive_partition_columns
from fxlake.sinks.tables import append_table, create_table, new_name, replace_table
from fxlake.sources.tables import read_payload_table, read_table

#: Ingestion window filter over the rate table.
FILTER_INGEST_WINDOW_SQL = """
SELECT * FROM fx_rates WHERE ingest_date >= DATE '2023-12-18' AND ingest_date < DATE '2023-12-19'
"""
#: Dimension rows of the report currencies (exact codes).
FILTER_CURRENCIES_SQL = """
SELECT * FROM currency_details WHERE currency_code IN ('USD', 'EUR', 'GBP')
"""
#: Rate rows of one calendar month in any year.
FILTER_MONTH_SQL = "SELECT * FROM fx_rates WHERE month(currency_date) = 10"
#: Every rate row joined to the dimension rows of its code.
JOIN_CURRENCY_DETAILS_SQL = """
SELECT f.*, c.name FROM fx_rates f JOIN currency_details c ON f.foreign_currency = c.currency_code
"""
#: Stored rates rounded to 6 places on their exact binary value.
ROUND_RATES_SQL = """
SELECT uuid, exchange_rate, CAST(printf('%.6f', exchange_rate) AS DOUBLE) AS rounded_rate
FROM fx_rates WHERE exchange_rate IS NOT NULL
"""
#: Zero-padded archive folders of each landed envelope's UTC landing day.
DERIVE_ARCHIVE_PARTITION_SQL = """
SELECT envelope_id, strftime(landed_at, '%Y') AS year, strftime(landed_at, '%m') AS month,
       strftime(landed_at, '%d') AS day
FROM rate_envelopes
"""


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def _p(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_payload_table(spark, tables_dir, name)


# --- decoding and derived columns ------------------------------------------------


def decode_payloads(spark, tables_dir):
    """Landed envelopes decoded into ``last_updated_at`` and the typed rate map."""
    d = env_ops.decode_envelopes(_p(spark, tables_dir, "rate_envelopes"))
    return d.select(
        "envelope_id",
        F.col("envelope.meta.last_updated_at").alias("last_updated_at"),
        F.col("envelope.data").alias("data"),
    )


def encode_payloads(spark, tables_dir):
    """Decoded envelopes encoded back to JSON text (a round trip of the decoder)."""
    d = env_ops.decode_envelopes(_p(spark, tables_dir, "rate_envelopes")).where(
        F.col("envelope").isNotNull()
    )
    return env_ops.encode_envelopes(d.select("envelope_id", "envelope")).select("envelope_id", "value")


def derive_currency_date(spark, tables_dir):
    """Calendar date written in each envelope's ``last_updated_at`` header."""
    d = decode_payloads(spark, tables_dir)
    return d.select("envelope_id", "last_updated_at", http_date_to_date("last_updated_at").alias("currency_date"))


def _daily_rows(spark, tables_dir) -> DataFrame:
    run = RunClock.now()
    c = env_ops.classify_envelopes(_p(spark, tables_dir, "rate_envelopes"))
    return env_ops.envelope_rate_rows(c, run.run_date, run.clock, keep=["envelope_id"])


def derive_rate_key(spark, tables_dir):
    """Rate key ``<code>/<ISO date>`` of every daily rate row."""
    return _daily_rows(spark, tables_dir).select("envelope_id", "foreign_currency", "currency_date", "uuid")


def stamp_fetch_time(spark, tables_dir):
    """Daily rate rows stamped with the run's clock, truncated to the second."""
    return _daily_rows(spark, tables_dir).select("envelope_id", "foreign_currency", "fetch_timestamp")


def round_rates(spark, tables_dir):
    """Stored rates rounded to 6 places on their exact binary value, ties to even."""
    return _t(spark, tables_dir, "fx_rates").where(F.col("exchange_rate").isNotNull()).select(
        "uuid", "exchange_rate", round_half_even_exact("exchange_rate").alias("rounded_rate")
    )


def derive_archive_partition(spark, tables_dir):
    """Zero-padded year, month and day folders of each envelope's landing day (UTC)."""
    return _t(spark, tables_dir, "rate_envelopes").select(
        "envelope_id", *archive_partition_columns("landed_at")
    )


# --- flattening and filters ------------------------------------------------------


def drop_undated_payloads(spark, tables_dir):
    """Envelopes whose header date is present and non-empty (undated ones dropped)."""
    envelopes = _p(spark, tables_dir, "rate_envelopes")
    return envelopes.where(env_ops.header_date_text("value") != "").select("envelope_id", "object_name", "value")


def flatten_daily_rates(spark, tables_dir):
    """One row per currency of each loadable envelope, rate as written (unrounded)."""
    d = env_ops.decode_envelopes(_p(spark, tables_dir, "rate_envelopes"))
    c = env_ops.classify_envelopes(d).where(F.col("status") == "loaded")
    return c.select("envelope_id", F.explode("envelope.data").alias("foreign_currency", "raw_rate"))


def flatten_historical_rates(spark, tables_dir):
    """One row per date key and code of each accepted history payload."""
    c = hist_ops.classify_history(_p(spark, tables_dir, "history_payloads"))
    return hist_ops.history_day_rows(c, keep=["payload_id"]).select(
        "payload_id", "date_key", "currency_date", F.col("code").alias("foreign_currency"),
        F.col("rate").alias("exchange_rate"),
    )


def flatten_currency_details(spark, tables_dir):
    """Dimension rows of every accepted currency-detail document."""
    c = name_ops.classify_names(_p(spark, tables_dir, "name_payloads"))
    return name_ops.currency_rows(c, keep=["payload_id"])


def tag_base_currency(spark, tables_dir):
    """Daily rate rows tagged with the account's base currency."""
    return _daily_rows(spark, tables_dir).select("envelope_id", "foreign_currency", "base_currency")


def filter_ingest_window(spark, tables_dir):
    """Rate rows loaded in the half-open ingestion window of the reports."""
    return _t(spark, tables_dir, "fx_rates").where(in_window("ingest_date", DEFAULT_WINDOW))


def filter_currencies(spark, tables_dir):
    """Dimension rows of the report currencies, compared exactly."""
    return _t(spark, tables_dir, "currency_details").where(F.col("currency_code").isin(list(DEFAULT_CODES)))


def filter_month(spark, tables_dir):
    """Rate rows of the report month in any year."""
    return _t(spark, tables_dir, "fx_rates").where(F.month("currency_date") == DEFAULT_MONTH)


def join_currency_details(spark, tables_dir):
    """Every rate row with the name of each dimension row of its code (inner join)."""
    dim = _t(spark, tables_dir, "currency_details").select("currency_code", "name")
    rates = _t(spark, tables_dir, "fx_rates")
    return rates.join(dim, rates.foreign_currency == dim.currency_code).select(
        *schemas.RATE_COLUMNS, "name"
    )


def project_report_columns(spark, tables_dir):
    """Report columns (code, name, date, rate) of every joined pair."""
    return join_currency_details(spark, tables_dir).select(
        F.col("foreign_currency").alias("currency_code"), "name", "currency_date", "exchange_rate"
    )


def aggregate_rate_stats(spark, tables_dir):
    """Max, min and mean rate per name, foreign currency and base over the whole table."""
    j = join_currency_details(spark, tables_dir)
    return j.groupBy("name", "foreign_currency", "base_currency").agg(
        F.max("exchange_rate").alias("max_forex_value"),
        F.min("exchange_rate").alias("min_forex_value"),
        F.avg("exchange_rate").alias("avg_forex_value"),
    ).select("max_forex_value", "min_forex_value", "avg_forex_value", "name", "foreign_currency", "base_currency")


# --- table writers -----------------------------------------------------------------


def _rate_table(spark, purpose):
    configure(spark)
    name = new_name(f"sink_{purpose}")
    create_table(spark, name, schemas.RATES, PARTITION, new_work_dir(spark, purpose))
    return name


def sink_create_typed(spark, tables_dir):
    """Create a rate table with the declared schema and load the daily rows into it."""
    table = _rate_table(spark, "create")
    append_table(_daily_rows(spark, tables_dir), table, CLUSTER)
    return spark.table(table)


def sink_append(spark, tables_dir):
    """Append the rate table to a new table twice: every row appears twice (no deduplication)."""
    table = _rate_table(spark, "append")
    rates = _t(spark, tables_dir, "fx_rates")
    append_table(rates, table, CLUSTER)
    append_table(rates, table, CLUSTER)
    return spark.table(table)


def sink_replace(spark, tables_dir):
    """Write the rate table, then replace it with its current rows: only the replacement remains."""
    table = _rate_table(spark, "replace")
    append_table(_t(spark, tables_dir, "fx_rates"), table, CLUSTER)
    replace_table(latest_per_key(spark.table(table), positive_only=False), table, CLUSTER)
    return spark.table(table)
