"""Checks and profiles of the landed raw payloads.

These answer operational questions about the landing area: which payloads
load, which are rejected and why, which landed twice or late, whether the
delivered history matches what was requested, and how the currency-detail
snapshots changed over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlake.functions.text import is_blank
from fxlake.operators import envelopes as env_ops
from fxlake.operators import history as hist_ops
from fxlake.operators import names as name_ops
from fxlake.operators import responses as resp_ops
from fxlake.plans.loads import RunClock, daily_rows
from fxlake.schemas import CURRENCIES, CURRENCY_ATTRIBUTES
from fxlake.session import configure, new_work_dir
from fxlake.sinks.tables import create_table, new_name, replace_table
from fxlake.sources.tables import read_payload_table, read_table


#: Envelopes landed more than a day after the date in their header.
LATE_LANDED_ENVELOPES_SQL = r"""
WITH h AS (
  SELECT envelope_id, landed_at,
         CAST(try_strptime(regexp_extract(json_extract_string(value, '$.meta.last_updated_at'),
           '^(?:mon|tue|wed|thu|fri|sat|sun), (\d{1,2} [a-z]{3} \d{4} \d{1,2}:\d{1,2}:\d{1,2}) (?:gmt|utc)$',
           1, 'i'), '%d %b %Y %H:%M:%S') AS DATE) AS header_date
  FROM rate_envelopes
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.meta') = 'OBJECT'
    AND json_type(value, '$.meta.last_updated_at') = 'VARCHAR')
SELECT envelope_id, header_date, landed_at, CAST(CAST(landed_at AS DATE) - header_date AS INTEGER) AS days_late
FROM h WHERE header_date IS NOT NULL AND CAST(landed_at AS DATE) - header_date > 1
"""

#: Payloads landed more than once (exact value; blank values ignored).
DUPLICATE_ENVELOPES_SQL = """
SELECT arg_min(envelope_id, (landed_at, envelope_id)) AS first_envelope_id, count(*) AS n_copies,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM rate_envelopes WHERE trim(value) <> ''
GROUP BY value HAVING count(*) > 1
"""


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def _p(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_payload_table(spark, tables_dir, name)


# --- daily envelopes ---------------------------------------------------------


def validate_rate_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every landed envelope (blank, rejected, undated, empty, loaded) and its row count."""
    c = env_ops.classify_envelopes(_p(spark, tables_dir, "rate_envelopes"))
    n = F.when(F.col("status") == "loaded", F.size("rates")).otherwise(0).cast("bigint")
    return c.select("envelope_id", "status", n.alias("n_rates"), "reason")


def duplicate_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads that landed more than once, grouped by exact value (blank values ignored)."""
    e = _p(spark, tables_dir, "rate_envelopes").where(~is_blank("value"))
    first = F.min(F.struct("landed_at", "envelope_id"))
    return (
        e.groupBy("value")
        .agg(
            first.alias("f"),
            F.count(F.lit(1)).alias("n_copies"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("n_copies") > 1)
        .select(F.col("f.envelope_id").alias("first_envelope_id"), "n_copies", "first_landed", "last_landed")
    )


def rates_per_header_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payload date: loadable envelopes, distinct codes, fewest and most codes per envelope."""
    c = env_ops.classify_envelopes(_p(spark, tables_dir, "rate_envelopes")).withColumn(
        "_n", F.size("rates")
    )
    rows = env_ops.explode_rates(c, ["envelope_id", "header_date", "_n"])
    return rows.groupBy(F.col("header_date").alias("currency_date")).agg(
        F.count_distinct("envelope_id").alias("n_envelopes"),
        F.count_distinct("code").alias("n_codes"),
        F.min("_n").cast("bigint").alias("min_codes"),
        F.max("_n").cast("bigint").alias("max_codes"),
    )


def late_landed_envelopes(spark: SparkSession, tables_dir: str, min_days: int = 1) -> DataFrame:
    """Envelopes landed more than ``min_days`` days after the date in their header."""
    c = env_ops.classify_envelopes(_p(spark, tables_dir, "rate_envelopes"))
    dated = c.where(F.col("header_date").isNotNull())
    days_late = F.datediff(F.to_date("landed_at"), F.col("header_date"))
    return dated.select(
        "envelope_id", "header_date", "landed_at", days_late.cast("int").alias("days_late")
    ).where(F.col("days_late") > min_days)


def reconcile_daily_with_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare rates of the landed envelopes with the rate table per currency and date.

    Both sides meet in one aggregation on (currency, date): the latest landed
    envelope's rate and the table's current rate, then a status.
    """
    run = RunClock.now()
    env_rows = daily_rows(_p(spark, tables_dir, "rate_envelopes"), run, keep=["envelope_id", "landed_at"])
    e = env_rows.select(
        "foreign_currency", "currency_date",
        F.struct("landed_at", "envelope_id", "exchange_rate").alias("e"),
        F.lit(None).cast("struct<fetch_timestamp:timestamp,ingest_date:date,exchange_rate:double>").alias("t"),
    )
    table = _t(spark, tables_dir, "fx_rates").where(F.col("base_currency") == env_ops.DEFAULT_BASE)
    t = table.where(F.col("currency_date").isNotNull() & F.col("exchange_rate").isNotNull()).select(
        "foreign_currency", "currency_date",
        F.lit(None).cast("struct<landed_at:timestamp,envelope_id:bigint,exchange_rate:double>").alias("e"),
        F.struct("fetch_timestamp", "ingest_date", "exchange_rate").alias("t"),
    )
    agg = e.unionByName(t).groupBy("foreign_currency", "currency_date").agg(
        F.max("e").alias("e"), F.max("t").alias("t")
    )
    er, tr = F.col("e.exchange_rate"), F.col("t.exchange_rate")
    status = (
        F.when(F.col("e").isNull(), "table_only")
        .when(F.col("t").isNull(), "envelope_only")
        .when(er == tr, "both_equal")
        .otherwise("both_differ")
    )
    return agg.select(
        "foreign_currency", "currency_date", status.alias("status"),
        er.alias("envelope_rate"), tr.alias("table_rate"),
    )


# --- history payloads --------------------------------------------------------


def validate_history_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form (payload or bundle), status and yield of every landed history payload."""
    c = hist_ops.classify_history(_p(spark, tables_dir, "history_payloads"))
    keys_with_rates = F.array_distinct(
        F.transform(F.filter("days", lambda d: F.size(d["rates"]) > 0), lambda d: d["date_key"])
    )
    pairs = F.array_distinct(
        F.flatten(
            F.transform(
                "days",
                lambda d: F.transform(d["rates"], lambda r: F.concat_ws("\0", d["date_key"], r["code"])),
            )
        )
    )
    loaded = F.col("status") == "loaded"
    return c.select(
        "payload_id",
        "form",
        "status",
        F.when(loaded, F.size(keys_with_rates)).otherwise(0).cast("bigint").alias("n_dates"),
        F.when(loaded, F.size(pairs)).otherwise(0).cast("bigint").alias("n_rates"),
    )


def history_range_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered dates of each accepted history payload against its requested range.

    Requested days are counted once per range, and only the delivered dates
    are matched against the calendar (an equi-join on range and date), so a
    range landed many times never multiplies its calendar by its copies.
    """
    c = hist_ops.classify_history(_p(spark, tables_dir, "history_payloads")).where(
        F.col("status").isin("loaded", "empty")
    )
    accepted = c.select("payload_id", "range_id")
    delivered = (
        c.select("payload_id", "range_id", F.inline_outer("days"))
        .where(F.col("date_key").isNotNull() & (F.size("rates") > 0))
        .select("payload_id", "range_id", F.col("currency_date").alias("request_date"))
        .distinct()
    )
    calendar = resp_ops.backfill_calendar(_t(spark, tables_dir, "backfill_ranges"))
    requested = calendar.groupBy("range_id").agg(F.count(F.lit(1)).alias("n_requested"))
    matched = delivered.join(
        calendar.select("range_id", "request_date", F.lit(1).alias("_in_range")),
        ["range_id", "request_date"],
        "left",
    )
    per_payload = matched.groupBy("payload_id").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.count("_in_range").alias("n_overlap"),
    )
    out = accepted.join(per_payload, "payload_id", "left").join(requested, "range_id", "left")
    n_req = F.coalesce("n_requested", F.lit(0))
    n_del = F.coalesce("n_delivered", F.lit(0))
    n_both = F.coalesce("n_overlap", F.lit(0))
    return out.select(
        "payload_id",
        "range_id",
        n_req.cast("bigint").alias("n_requested"),
        n_del.cast("bigint").alias("n_delivered"),
        (n_del - n_both).cast("bigint").alias("n_extra"),
        (n_req - n_both).cast("bigint").alias("n_missing"),
    )


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payloads per landing table, reason and landing month.

    The same classification as the loaders, so the counts are what the daily,
    history and names loads set aside (names: documents that would not load).
    """
    env = env_ops.classify_envelopes(_p(spark, tables_dir, "rate_envelopes")).where(
        F.col("status") == "rejected"
    ).select(F.lit("rate_envelopes").alias("source"), "landed_at", "reason")
    hist = hist_ops.classify_history(_p(spark, tables_dir, "history_payloads")).where(
        F.col("status") == "rejected"
    ).select(F.lit("history_payloads").alias("source"), "landed_at", "reason")
    names = name_ops.classify_names(_p(spark, tables_dir, "name_payloads")).where(
        ~F.col("accepted")
    ).select(
        F.lit("name_payloads").alias("source"),
        "landed_at",
        F.regexp_replace("reason", ":.*$", "").alias("reason"),
    )
    rejects = env.unionByName(hist).unionByName(names)
    return rejects.groupBy(
        "source", "reason", F.trunc(F.to_date("landed_at"), "month").alias("landed_month")
    ).agg(F.count(F.lit(1)).alias("n_rejected"))


# --- currency-detail snapshots -------------------------------------------------


def validate_name_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed currency-detail document would load, its entry count and why not."""
    c = name_ops.classify_names(_p(spark, tables_dir, "name_payloads"))
    return c.select(
        "payload_id",
        "landed_at",
        F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("status"),
        F.coalesce(F.size("entries"), F.lit(0)).cast("bigint").alias("n_entries"),
        "reason",
    )


def snapshot_entries(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted currency-detail snapshots in landing order.

    Returns ``(snapshots, entries)``: ``snapshots`` has ``idx, payload_id,
    landed_at`` (1 = oldest accepted); ``entries`` has ``idx, currency_code``
    and the seven attributes.  The ordering window runs over one row per
    snapshot document, never over entries.
    """
    c = name_ops.classify_names(payloads).where("accepted")
    order = Window.orderBy("landed_at", "payload_id")
    snaps = c.select("payload_id", "landed_at").withColumn("idx", F.row_number().over(order))
    entries = name_ops.currency_rows(c, keep=["payload_id"]).join(
        snaps.select("payload_id", "idx"), "payload_id"
    )
    return snaps, entries.drop("payload_id")


def _attrs_differ(a: str, b: str) -> F.Column:
    diffs = [~F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in CURRENCY_ATTRIBUTES]
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def currency_detail_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes added, removed or changed between consecutive accepted snapshots."""
    snaps, entries = snapshot_entries(_p(spark, tables_dir, "name_payloads"))
    attrs = F.struct(*CURRENCY_ATTRIBUTES)
    cur = entries.select("idx", "currency_code", attrs.alias("c"))
    prev = entries.select((F.col("idx") + 1).alias("idx"), "currency_code", attrs.alias("p"))
    j = cur.join(prev, ["idx", "currency_code"], "full_outer")
    change = (
        F.when(F.col("p").isNull(), "added")
        .when(F.col("c").isNull(), "removed")
        .when(_attrs_differ("c", "p"), "changed")
    )
    j = j.withColumn("change", change).where(F.col("change").isNotNull())
    j = j.join(snaps, "idx").where(F.col("idx") >= 2)
    return j.select("payload_id", "landed_at", "currency_code", "change")


HISTORY_SCHEMA = T.StructType(
    [
        *CURRENCIES.fields,
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("merged_until", T.TimestampType()),
        T.StructField("merged_payload", T.LongType()),
    ]
)


def scd2_currency_details(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Slowly changing history of each code's attributes with validity intervals.

    Merges the landed snapshots into the history table ``table`` (a new one by
    default) and returns it.
    """
    payloads = _p(spark, tables_dir, "name_payloads")
    if table is None:
        table = new_name("currency_history")
        create_table(spark, table, HISTORY_SCHEMA, folder=new_work_dir(spark, "currency-history"))
    merge_currency_history(payloads, table)
    return read_currency_history(spark, table)


def read_currency_history(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).where("currency_code IS NOT NULL").drop("merged_until", "merged_payload")


def merge_currency_history(payloads: DataFrame, table: str) -> None:
    """Merge the snapshots that landed after the last merged one into the history table.

    All new snapshots are merged in one pass: the open versions take part as the
    snapshot before them and keep their start, closed ones stay as they are.  A
    row without a currency code records the last snapshot merged with them, so a run without newer snapshots changes nothing.
    """
    spark = payloads.sparkSession
    create_table(spark, table, HISTORY_SCHEMA)
    stored = spark.table(table)
    last = stored.where("currency_code IS NULL").select("merged_until", "merged_payload").first()
    if last is not None:
        until, payload = F.lit(last.merged_until), F.lit(last.merged_payload)
        landed = F.col("landed_at")
        payloads = payloads.where((landed > until) | ((landed == until) & (F.col("payload_id") > payload)))
    snaps, entries = snapshot_entries(payloads)
    newest = snaps.agg(F.max(F.struct("landed_at", "payload_id")).alias("m")).first().m
    if newest is None:
        return
    history = stored.where("currency_code IS NOT NULL").drop("merged_until", "merged_payload")
    current = history.where("is_current")
    # A start of its own per code: the open versions began with different snapshots.
    began = current.select("currency_code", F.col("valid_from").alias("_began"))
    before = spark.range(1).select(
        F.lit(0).alias("idx"), F.lit(None).cast("timestamp").alias("landed_at"))
    versions = scd2_from_entries(
        snaps.select("idx", "landed_at").unionByName(before),
        entries.unionByName(current.select(F.lit(0).alias("idx"), "currency_code", *CURRENCY_ATTRIBUTES)),
    )
    # Only versions that go on from an open one have no start yet.
    versions = versions.join(began, "currency_code", "left").withColumn(
        "valid_from", F.coalesce("valid_from", "_began")).drop("_began")
    mark = spark.range(1).select(
        F.lit(newest.landed_at).alias("merged_until"), F.lit(newest.payload_id).alias("merged_payload"))
    rows = history.where("NOT is_current").unionByName(versions).unionByName(mark, allowMissingColumns=True)
    replace_table(rows, table)


def scd2_from_entries(snaps: DataFrame, entries: DataFrame) -> DataFrame:
    """Versions of each code: maximal runs of consecutive snapshots with equal attributes."""
    attrs = F.struct(*CURRENCY_ATTRIBUTES)
    by_code = Window.partitionBy("currency_code").orderBy("idx")
    e = entries.withColumn("_a", attrs)
    prev_idx = F.lag("idx").over(by_code)
    prev_a = F.lag("_a").over(by_code)
    new_version = prev_idx.isNull() | (prev_idx != F.col("idx") - 1) | ~prev_a.eqNullSafe(F.col("_a"))
    e = e.withColumn("_new", F.when(new_version, 1).otherwise(0))
    e = e.withColumn(
        "_ver", F.sum("_new").over(by_code.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    versions = e.groupBy("currency_code", "_ver").agg(
        F.min("idx").alias("_first"), F.max("idx").alias("_last"), F.first("_a").alias("_a")
    )
    s = snaps.select("idx", "landed_at")
    out = versions.join(
        s.select(F.col("idx").alias("_first"), F.col("landed_at").alias("valid_from")), "_first"
    ).join(
        s.select((F.col("idx") - 1).alias("_last"), F.col("landed_at").alias("valid_to")),
        "_last",
        "left",
    )
    return out.select(
        "currency_code",
        *[F.col(f"_a.{k}").alias(k) for k in CURRENCY_ATTRIBUTES],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
