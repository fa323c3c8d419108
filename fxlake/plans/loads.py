"""Load jobs: rate table and currency dimension from landed raw payloads.

* daily load      - envelopes appended to the rate table (partitioned by ``ingest_date``)
* history load    - history payloads (and bundles) replace the whole rate table
* names load      - the newest currency-detail document replaces the dimension
* rebuild         - history replace followed by the daily append, in one run
* merge           - daily rows upserted into a deduplicated rate table
* backfill        - backfill requests + captured responses appended as rates
* fill            - rates of history payloads that the table lacks, appended
* replay          - the daily archive loaded again
* landing         - newest names document and latest rates envelope per feed
* archives        - daily (last copy per day) and monthly (every copy)

Every job stamps its rows with one clock value taken when the job starts
(``fetch_timestamp``, to the second) and a run date (``ingest_date``, the UTC
date of the clock unless given).  Rejected inputs are written to a quarantine
folder with their id and a reason; a replace only becomes visible once all
new rows are written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlake import schemas
from fxlake.functions.text import scrub_nonprintable
from fxlake.operators import envelopes as env_ops
from fxlake.operators import history as hist_ops
from fxlake.operators import names as name_ops
from fxlake.operators import responses as resp_ops
from fxlake.operators.observations import KEY, latest_per_key
from fxlake.session import configure, new_work_dir
from fxlake.sinks import archive
from fxlake.sinks.tables import (
    append_table,
    create_table,
    new_name,
    overwrite_partitions,
    replace_table,
    write_quarantine,
)
from fxlake.sources.tables import read_payload_table, read_table

PARTITION = ["ingest_date"]
#: Rows of a partition are clustered by series and date, which also keeps
#: per-series scans of a partition to few row groups.
CLUSTER = ["base_currency", "foreign_currency", "currency_date"]


@dataclass
class RunClock:
    """Clock value and run date stamped on the rows of one load run."""

    clock: dt.datetime
    run_date: dt.date

    @classmethod
    def now(cls, run_date: dt.date | None = None) -> "RunClock":
        clock = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        return cls(clock, run_date or clock.date())


def classify_once(classified: DataFrame) -> DataFrame:
    """Keep the parsed payloads for both outputs of a load, with the raw text of rejected ones only."""
    raw = F.when(F.col("status") == "rejected", F.col("value"))
    return classified.withColumn("value", raw).persist(StorageLevel.MEMORY_AND_DISK)


# --- daily envelopes ---------------------------------------------------------


def load_daily_rates(
    envelopes: DataFrame,
    table: str,
    quarantine_root: str,
    run: RunClock | None = None,
    base_currency: str = env_ops.DEFAULT_BASE,
) -> None:
    """Validate envelopes, quarantine rejects and append their rate rows to the catalogue table ``table``."""
    run = run or RunClock.now()
    create_table(envelopes.sparkSession, table, schemas.RATES, PARTITION)
    classified = classify_once(env_ops.classify_envelopes(envelopes))
    try:
        write_quarantine(env_ops.rejected_envelopes(classified), quarantine_root)
        rows = env_ops.envelope_rate_rows(classified, run.run_date, run.clock, base_currency)
        append_table(rows, table, CLUSTER)
    finally:
        classified.unpersist()


def daily_rows(
    envelopes: DataFrame, run: RunClock, base_currency: str = env_ops.DEFAULT_BASE, keep=None
) -> DataFrame:
    """Rate rows of the loadable envelopes, without writing anything."""
    classified = env_ops.classify_envelopes(envelopes)
    return env_ops.envelope_rate_rows(classified, run.run_date, run.clock, base_currency, keep)


# --- history payloads --------------------------------------------------------


def load_historical_rates(
    payloads: DataFrame,
    table: str,
    quarantine_root: str,
    run: RunClock | None = None,
    base_currency: str = env_ops.DEFAULT_BASE,
) -> None:
    """Scrub and validate history payloads, quarantine rejects, and replace the rate table."""
    run = run or RunClock.now()
    create_table(payloads.sparkSession, table, schemas.RATES, PARTITION)
    classified = classify_once(hist_ops.classify_history(payloads).drop("scrubbed"))
    try:
        write_quarantine(hist_ops.rejected_history(classified), quarantine_root)
        rows = hist_ops.history_rate_rows(classified, run.run_date, run.clock, base_currency)
        replace_table(rows, table, CLUSTER)
    finally:
        classified.unpersist()


def rebuild_rates_table(
    payloads: DataFrame,
    envelopes: DataFrame,
    table: str,
    quarantine_root: str,
    run: RunClock | None = None,
) -> None:
    """Replace the rate table from history payloads, then append every daily envelope.

    Both parts are written before the table moves to its new folder, so a
    failure at any point keeps the previous table and a rerun gives the same
    table rather than a doubled one.
    """
    run = run or RunClock.now()
    create_table(payloads.sparkSession, table, schemas.RATES, PARTITION)
    hist = classify_once(hist_ops.classify_history(payloads).drop("scrubbed"))
    env = classify_once(env_ops.classify_envelopes(envelopes))
    try:
        write_quarantine(
            hist_ops.rejected_history(hist).select(
                F.lit("history").alias("source"), F.col("payload_id").alias("id"), "reason", "value"
            ).unionByName(
                env_ops.rejected_envelopes(env).select(
                    F.lit("envelope").alias("source"), F.col("envelope_id").alias("id"),
                    "reason", "value",
                )
            ),
            quarantine_root,
        )
        rows = hist_ops.history_rate_rows(hist, run.run_date, run.clock).unionByName(
            env_ops.envelope_rate_rows(env, run.run_date, run.clock)
        )
        replace_table(rows, table, CLUSTER)
    finally:
        hist.unpersist()
        env.unpersist()


# --- currency dimension ------------------------------------------------------


class LoadRejected(RuntimeError):
    """Raised when the input of a replace job is invalid; the table is left unchanged."""


def newest_names_document(payloads: DataFrame) -> DataFrame:
    """The currency-detail document with the latest ``landed_at`` (ties: larger ``payload_id``)."""
    return payloads.agg(F.max(F.struct("landed_at", "payload_id", "value")).alias("b")).select(
        "b.payload_id", "b.landed_at", "b.value"
    )


def load_currency_details(payloads: DataFrame, table: str) -> None:
    """Replace the currency dimension with the newest landed currency-detail document.

    Fails (raising :class:`LoadRejected`) without touching the table when the
    document is invalid JSON, lacks ``data`` or an entry lacks an attribute.
    """
    create_table(payloads.sparkSession, table, schemas.CURRENCIES)
    doc = name_ops.classify_names(newest_names_document(payloads)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        if doc.where(~F.col("accepted")).limit(1).count() > 0:
            raise LoadRejected("newest currency-detail document is invalid; dimension kept")
        replace_table(name_ops.currency_rows(doc), table)
    finally:
        doc.unpersist()


# --- merge ---------------------------------------------------------------------

#: The deduplicated rate table is partitioned by the month of ``currency_date``:
#: an upsert of daily rows then rewrites only the few months it touches.
MERGED_PARTITION = ["currency_month"]
MERGED_CLUSTER = ["base_currency", "foreign_currency", "currency_date"]
MERGED_SCHEMA = T.StructType(schemas.RATES.fields + [T.StructField("currency_month", T.DateType())])


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("currency_month", F.trunc("currency_date", "month"))


def build_merged_table(rates: DataFrame, table: str) -> None:
    """Create (or fully replace) the deduplicated rate table from a rate table."""
    create_table(rates.sparkSession, table, MERGED_SCHEMA, MERGED_PARTITION)
    replace_table(_with_month(latest_per_key(rates, positive_only=False)), table, MERGED_CLUSTER)


def read_merged_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*schemas.RATE_COLUMNS)


def merge_daily_into_rates(
    envelopes: DataFrame,
    table: str,
    quarantine_root: str,
    run: RunClock | None = None,
    base_rates: DataFrame | None = None,
) -> None:
    """Upsert the envelopes' rows into the deduplicated rate table ``table``.

    A key quoted by any envelope takes the row of the latest landed envelope
    (ties: larger id); other keys keep their current row.  Existing and new rows
    meet in one aggregation on the key (map-side partial), no join.

    Only the currency months that the new rows touch are read and written anew,
    each as a whole; the rest of the table is left as it is.  With ``base_rates`` (a
    rate table with any number of rows per key) the table is built anew from those
    and the envelopes in one pass.  The envelopes are classified once for the
    quarantine and the merge.
    """
    run = run or RunClock.now()
    spark = envelopes.sparkSession
    create_table(spark, table, MERGED_SCHEMA, MERGED_PARTITION)
    classified = classify_once(env_ops.classify_envelopes(envelopes))
    try:
        write_quarantine(env_ops.rejected_envelopes(classified), quarantine_root)
        new_rows = env_ops.envelope_rate_rows(
            classified, run.run_date, run.clock, keep=["envelope_id", "landed_at"]
        )
        if base_rates is not None:
            usable = base_rates.where("currency_date IS NOT NULL AND exchange_rate IS NOT NULL")
            replace_table(_with_month(_merge_rows(usable, new_rows)), table, MERGED_CLUSTER)
            return
        months = (
            new_rows.select(F.trunc("currency_date", "month").alias("currency_month")).distinct()
        )
        touched = spark.table(table).join(months, "currency_month", "left_semi")
        merged = _merge_rows(touched.select(*schemas.RATE_COLUMNS), new_rows)
        overwrite_partitions(_with_month(merged), table, MERGED_CLUSTER)
    finally:
        classified.unpersist()


def _merge_rows(current_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    current = current_rows.select(
        *schemas.RATE_COLUMNS,
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("_landed"),
        F.lit(None).cast("bigint").alias("_id"),
    )
    new = new_rows.select(
        *schemas.RATE_COLUMNS,
        F.lit(1).alias("_src"),
        F.col("landed_at").alias("_landed"),
        F.col("envelope_id").alias("_id"),
    )
    order = ["_src", "_landed", "_id", "fetch_timestamp", "ingest_date", "exchange_rate", "uuid"]
    best = current.unionByName(new).groupBy(*KEY).agg(F.max(F.struct(*order)).alias("b"))
    return best.select(
        F.col("b.uuid").alias("uuid"),
        F.col("b.fetch_timestamp").alias("fetch_timestamp"),
        "currency_date",
        "base_currency",
        "foreign_currency",
        F.col("b.exchange_rate").alias("exchange_rate"),
        F.col("b.ingest_date").alias("ingest_date"),
    )


# --- backfill ----------------------------------------------------------------


def backfill_history(
    ranges: DataFrame,
    responses: DataFrame,
    table: str,
    staging_dir: str,
    run: RunClock | None = None,
) -> DataFrame:
    """Append rates for every requested backfill day with a usable captured response.

    The rows (with ``range_id`` and ``response_id``) are staged once, then the
    rate columns are appended to the rate table; returns the staged rows.
    """
    run = run or RunClock.now()
    spark = ranges.sparkSession
    rows = resp_ops.backfill_rate_rows(ranges, responses)
    rows.write.mode("errorifexists").parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    stamped = staged.select(
        "uuid",
        F.lit(run.clock).cast("timestamp").alias("fetch_timestamp"),
        "currency_date",
        "base_currency",
        "foreign_currency",
        "exchange_rate",
        F.lit(run.run_date).cast("date").alias("ingest_date"),
    )
    create_table(spark, table, schemas.RATES, PARTITION)
    append_table(stamped, table, CLUSTER)
    return staged


# --- missing rates -------------------------------------------------------------


def fill_missing_rates(
    payloads: DataFrame,
    ranges: DataFrame,
    table: str,
    quarantine_root: str,
    staging_dir: str,
    run: RunClock | None = None,
) -> DataFrame:
    """Append the delivered rates whose base, currency and date the rate table lacks; returns these rows.

    A payload belongs to the base currency of its backfill range; payloads without a
    range are left out.  Of several payloads with a rate for one key the latest landed
    counts (ties: larger id, then rate, then uuid).  A key whose rows all have a null
    rate is lacking.  The rows are staged before the append, and a second run finds
    none left to add.
    """
    run = run or RunClock.now()
    spark = payloads.sparkSession
    create_table(spark, table, schemas.RATES, PARTITION)
    requested = ranges.select("range_id", F.upper("base_currency").alias("_base")).distinct()
    held = spark.table(table).where(F.col("exchange_rate").isNotNull()).select(*KEY)
    order = ["landed_at", "payload_id", "exchange_rate", "uuid", "fetch_timestamp", "ingest_date"]
    classified = classify_once(hist_ops.classify_history(payloads).drop("scrubbed"))
    try:
        write_quarantine(hist_ops.rejected_history(classified), quarantine_root)
        delivered = hist_ops.history_rate_rows(
            classified, run.run_date, run.clock, keep=["payload_id", "range_id", "landed_at"]
        ).join(requested, "range_id").withColumn("base_currency", F.col("_base"))
        newest = delivered.groupBy(*KEY).agg(F.max(F.struct(*order)).alias("b")).select(*KEY, "b.*")
        missing = newest.join(held, KEY, "left_anti").select(*schemas.RATE_COLUMNS)
        missing.write.mode("errorifexists").parquet(staging_dir)
    finally:
        classified.unpersist()
    staged = spark.read.schema(schemas.RATES).parquet(staging_dir)
    append_table(staged, table, CLUSTER)
    return staged


# --- landing and archives ----------------------------------------------------


def land_latest_payloads(responses: DataFrame, landing_root: str) -> None:
    """Land the newest names document and latest-rates envelope, one folder per feed.

    Only the folders of feeds with a capture are overwritten (dynamic
    partition overwrite); other feeds' landed objects stay as they are.
    """
    landed = resp_ops.latest_feed_payloads(responses)
    (
        landed.write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("feed")
        .parquet(landing_root)
    )


def scrub_payloads(payloads: DataFrame, output_dir: str) -> None:
    """Write scrubbed copies of history payloads to a new location; originals are kept."""
    payloads.select("payload_id", scrub_nonprintable("value").alias("value")).write.mode(
        "errorifexists"
    ).parquet(output_dir)


# --- (spark, tables_dir) entry points ------------------------------------------


def _work(spark: SparkSession, name: str) -> tuple[str, str]:
    configure(spark)
    work = new_work_dir(spark, name)
    return f"{work}/files", f"{work}/quarantine"


def _new_table(spark: SparkSession, name: str, schema: T.StructType, partition_by: list[str] | None = None) -> tuple[str, str]:
    """A new table with its files in a folder of this run, and the folder for rejected rows."""
    files, quarantine = _work(spark, name)
    table = new_name(name.replace("-", "_"))
    create_table(spark, table, schema, partition_by, files)
    return table, quarantine


def run_load_daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the landed daily envelopes to a new rate table; returns the table."""
    table, quarantine = _new_table(spark, "load-daily", schemas.RATES, PARTITION)
    load_daily_rates(read_payload_table(spark, tables_dir, "rate_envelopes"), table, quarantine)
    return spark.table(table)


def run_load_historical_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a rate table from the landed history payloads; returns the table."""
    table, quarantine = _new_table(spark, "load-history", schemas.RATES, PARTITION)
    load_historical_rates(read_payload_table(spark, tables_dir, "history_payloads"), table, quarantine)
    return spark.table(table)


def run_rebuild_rates_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a rate table from all landed history payloads and daily envelopes."""
    table, quarantine = _new_table(spark, "rebuild", schemas.RATES, PARTITION)
    rebuild_rates_table(
        read_payload_table(spark, tables_dir, "history_payloads"),
        read_payload_table(spark, tables_dir, "rate_envelopes"),
        table,
        quarantine,
    )
    return spark.table(table)


def run_load_currency_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the dimension from the newest landed currency-detail document.

    An invalid newest document leaves the (new, empty) dimension unchanged.
    """
    table, _ = _new_table(spark, "load-names", schemas.CURRENCIES)
    try:
        load_currency_details(read_payload_table(spark, tables_dir, "name_payloads"), table)
    except LoadRejected:
        pass
    return spark.table(table)


def run_merge_daily_into_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed envelopes into the deduplicated form of the rate table."""
    table, quarantine = _new_table(spark, "merge", MERGED_SCHEMA, MERGED_PARTITION)
    merge_daily_into_rates(
        read_payload_table(spark, tables_dir, "rate_envelopes"),
        table,
        quarantine,
        base_rates=read_table(spark, tables_dir, "fx_rates"),
    )
    return read_merged_table(spark, table)


def run_backfill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill rate rows from requests and captured historical responses."""
    table, _ = _new_table(spark, "backfill", schemas.RATES, PARTITION)
    return backfill_history(
        read_table(spark, tables_dir, "backfill_ranges"),
        read_payload_table(spark, tables_dir, "rate_responses"),
        table,
        new_work_dir(spark, "staged"),
    )


def run_fill_missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the gaps of a copy of the rate table from the history payloads; returns the added rows."""
    table, quarantine = _new_table(spark, "fill-missing", schemas.RATES)
    append_table(read_table(spark, tables_dir, "fx_rates"), table)
    return fill_missing_rates(
        read_payload_table(spark, tables_dir, "history_payloads"),
        read_table(spark, tables_dir, "backfill_ranges"),
        table,
        quarantine,
        new_work_dir(spark, "staged"),
    )


def run_land_latest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the newest names and latest-rates payloads; returns the landed objects."""
    table, _ = _work(spark, "landing")
    land_latest_payloads(read_payload_table(spark, tables_dir, "rate_responses"), table)
    landed = spark.read.parquet(table)
    return landed.select("feed", "response_id", "captured_at", "value")


def run_archive_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the landed envelopes by day (last copy wins); returns the archive read back."""
    root, _ = _work(spark, "archive-daily")
    archive.archive_daily(read_payload_table(spark, tables_dir, "rate_envelopes"), root)
    return archive.read_daily_archive(spark, root)


def run_archive_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the landed envelopes to a monthly archive; returns the archive read back."""
    root, _ = _work(spark, "archive-monthly")
    archive.archive_monthly(read_payload_table(spark, tables_dir, "rate_envelopes"), root)
    return archive.read_monthly_archive(spark, root)


def run_replay_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive envelopes by day, then load the archived envelopes again as rate rows."""
    root, _ = _work(spark, "replay-archive")
    table, quarantine = _new_table(spark, "replay", schemas.RATES, PARTITION)
    archive.archive_daily(read_payload_table(spark, tables_dir, "rate_envelopes"), root)
    archived = archive.read_daily_archive(spark, root).select(
        "envelope_id", F.lit("archive").alias("object_name"),
        F.lit(None).cast("timestamp").alias("landed_at"), "value",
    )
    load_daily_rates(archived, table, quarantine)
    return spark.table(table)


def run_scrub_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write scrubbed history payloads to a new location; returns them read back."""
    root, _ = _work(spark, "scrub")
    scrub_payloads(read_payload_table(spark, tables_dir, "history_payloads"), root)
    return spark.read.parquet(root).select("payload_id", "value")
