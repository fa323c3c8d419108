"""Streaming jobs over the landing tables.

Every job reads a landing table as a file stream (see
:func:`fxlake.sources.stream.landing_stream`), keeps a checkpoint under the
cluster's checkpoint folder, and is restartable: after a stop, a rerun
continues with the files that landed since, without loss or double counting.

* ``load_daily_incremental`` - envelopes to their own rate output, rejects to a
  quarantine folder, and the names of loaded objects to a table, by one writer.
* ``stream_landing_counts`` / ``stream_response_error_windows`` - additive
  counts per time window.  Each micro-batch writes its partial counts into
  its own batch folder (rewritten, not duplicated, if the batch is replayed);
  the result view sums the partials.
* ``stream_dedupe_envelopes`` - drops repeats of a payload within 24 hours;
  per-payload state holds the last landing time and is dropped once newer
  landings are a day ahead, so state stays bounded.
* ``stream_latest_rates`` - keeps the newest rate per currency, a table per micro-batch.
* ``stream_rate_move_alerts`` - per-currency state with the previous rate.

The order-dependent monitors (repeats, moves) run per micro-batch with
``foreachBatch``: the state of the previous batch joins the batch as earlier
rows, the previous row of each key is found with
:func:`fxlake.operators.ordering.previous_in_order` (no key is gathered into
one task), and output and state are written under the batch id, so a batch
that runs again after a failure rewrites its own folders.

The ``(spark, tables_dir)`` functions run a job until all landed data is
processed (``availableNow``) and return its result, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.functions.text import is_blank
from fxlake.operators import envelopes as env_ops
from fxlake.operators.ordering import previous_in_order
from fxlake.plans.loads import RunClock, classify_once
from fxlake.session import configure, new_work_dir
from fxlake.sources.stream import landing_stream
from fxlake.sources.tables import spread_rows

#: Window of the repeat check of ``stream_dedupe_envelopes``.
DEDUP_WINDOW = dt.timedelta(hours=24)
#: Move that raises an alert, in percent.
MOVE_ALERT_PCT = 5.0


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- incremental load ----------------------------------------------------------


LOADED_OBJECTS = "object_name string, batch_id bigint"


def _incremental_writer(output_dir: str, quarantine_dir: str, objects_dir: str, run: RunClock):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One copy of each object: the first that landed.  An object without a name is known by its id.
        name = F.coalesce("object_name", F.concat(F.lit("id "), "envelope_id"))
        first = F.min(F.struct("landed_at", "envelope_id", "object_name", "value")).alias("row")
        landed = batch.groupBy(name.alias("name")).agg(first)
        loaded = spark.createDataFrame([], LOADED_OBJECTS)
        if any(earlier < batch_id for earlier in _batch_dirs(spark, objects_dir)):
            loaded = spark.read.schema(LOADED_OBJECTS).parquet(objects_dir).where(F.col("batch_id") < batch_id)
        new = landed.join(loaded.select(F.col("object_name").alias("name")), "name", "left_anti")
        classified = classify_once(env_ops.classify_envelopes(spread_rows(new.select("name", "row.*"))))
        try:
            _write_batch(env_ops.envelope_rate_rows(classified, run.run_date, run.clock), output_dir, batch_id, ["ingest_date"])
            _write_batch(env_ops.rejected_envelopes(classified), quarantine_dir, batch_id)
            _write_batch(classified.select(F.col("name").alias("object_name")), objects_dir, batch_id)
        finally:
            classified.unpersist()

    return write


def start_daily_incremental(
    envelopes: DataFrame,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    run: RunClock | None = None,
):
    """Start the incremental load of a stream of envelopes; returns the query.

    Each micro-batch writes its rates to ``output_dir``, its rejects to
    ``quarantine_dir`` and the names of its objects below ``checkpoint_dir``, each in
    a folder of its own that a repeated batch writes anew.  A landed object is known
    by its ``object_name``: one that is delivered again, in whatever file, is
    skipped.  The run's clock and date are fixed when the run starts.
    """
    writer = _incremental_writer(output_dir, quarantine_dir, f"{checkpoint_dir}/objects", run or RunClock.now())
    return (
        envelopes.writeStream.foreachBatch(writer)
        .option("checkpointLocation", f"{checkpoint_dir}/stream")
        .trigger(availableNow=True)
        .start()
    )


def load_daily_incremental(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the envelopes landed since the previous run into the incremental rate output.

    ``work_dir`` holds the output and the checkpoint; pass the same folder again
    to continue from the previous run.  Without it, a new folder is started.
    Returns all rates loaded so far.
    """
    configure(spark)
    work = work_dir or new_work_dir(spark, "incremental")
    stream = landing_stream(spark, tables_dir, "rate_envelopes", schemas.RATE_ENVELOPES)
    _run(start_daily_incremental(stream, f"{work}/rates", f"{work}/quarantine", f"{work}/checkpoint"))
    return spark.read.schema(schemas.RATES).parquet(f"{work}/rates").select(*schemas.RATE_COLUMNS)


# --- additive window counts --------------------------------------------------------


def _partial_counts_writer(parts_dir: str, partials):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            partials(batch)
            .write.mode("overwrite")
            .parquet(f"{parts_dir}/batch_id={batch_id}")
        )

    return write


def landing_count_partials(batch: DataFrame) -> DataFrame:
    """Per hour window and payload hash: copies and blank copies in one micro-batch."""
    return batch.groupBy(
        F.window("landed_at", "1 hour").start.alias("window_start"),
        F.sha2(F.coalesce("value", F.lit("")), 256).alias("value_hash"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(is_blank("value"), 1)).alias("n_blank"),
    )


def landing_counts_view(spark: SparkSession, parts_dir: str) -> DataFrame:
    """Hourly landing counts from the per-batch partials."""
    parts = spark.read.parquet(parts_dir)
    per_value = parts.groupBy("window_start", "value_hash").agg(
        F.sum("n").alias("n"), F.sum("n_blank").alias("n_blank")
    )
    return per_value.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("n_envelopes"),
        F.sum("n_blank").cast("bigint").alias("n_blank"),
        F.count(F.lit(1)).alias("n_distinct_values"),
    )


def start_landing_counts(envelopes: DataFrame, work_dir: str):
    """Start the hourly landing counts over a stream of envelopes; results under ``work_dir``."""
    return (
        envelopes.writeStream.foreachBatch(
            _partial_counts_writer(f"{work_dir}/parts", landing_count_partials)
        )
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_landing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of landed envelopes, maintained by a stream over the landing table."""
    configure(spark)
    work = new_work_dir(spark, "landing-counts")
    stream = landing_stream(spark, tables_dir, "rate_envelopes", schemas.RATE_ENVELOPES)
    _run(start_landing_counts(stream, work))
    return landing_counts_view(spark, f"{work}/parts")


def error_window_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy("feed", F.window("captured_at", "1 day").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("status_code") != 200, 1)).alias("e")
    )


def error_windows_view(spark: SparkSession, parts_dir: str) -> DataFrame:
    parts = spark.read.parquet(parts_dir)
    return parts.groupBy("feed", "window_start").agg(
        F.sum("n").cast("bigint").alias("n_responses"), F.sum("e").cast("bigint").alias("n_errors")
    ).withColumn("error_share", F.col("n_errors") / F.col("n_responses"))


def start_error_windows(responses: DataFrame, work_dir: str):
    """Start the daily error counts over a stream of captured responses."""
    return (
        responses.writeStream.foreachBatch(
            _partial_counts_writer(f"{work_dir}/parts", error_window_partials)
        )
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_response_error_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily error counts per feed of the rate service, from a stream of captured responses."""
    configure(spark)
    work = new_work_dir(spark, "error-windows")
    stream = landing_stream(spark, tables_dir, "rate_responses", schemas.RATE_RESPONSES)
    _run(start_error_windows(stream, work))
    return error_windows_view(spark, f"{work}/parts")


# --- per-batch state -------------------------------------------------------------


def _batch_dirs(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and name[len("batch_id="):].isdigit():
            ids.append(int(name[len("batch_id="):]))
    return sorted(ids)


def read_state_before(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """State written by the latest micro-batch before ``batch_id`` (empty if none).

    Each batch writes its state into its own folder, so a replayed batch reads
    the same state again and rewrites its own folder: the result does not
    depend on how often a batch ran.
    """
    earlier = [b for b in _batch_dirs(spark, root) if b < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/batch_id={earlier[-1]}")


def _write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    df.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(f"{root}/batch_id={batch_id}")


# --- repeats within a day ------------------------------------------------------------

DEDUP_STATE = "value_hash string, landed_at timestamp, envelope_id bigint"


def _dedupe_writer(work_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(~is_blank("value")).select(
            "envelope_id", "landed_at", "object_name", F.sha2("value", 256).alias("value_hash"),
            F.lit(False).alias("_state"),
        )
        state = read_state_before(spark, f"{work_dir}/state", batch_id, DEDUP_STATE).select(
            "envelope_id", "landed_at", F.lit(None).cast("string").alias("object_name"),
            "value_hash", F.lit(True).alias("_state"),
        )
        both = rows.unionByName(state)
        marked = previous_in_order(
            both, ["value_hash"], ["landed_at", "envelope_id"], ["landed_at"], F.to_date("landed_at")
        ).persist()
        try:
            window_s = int(DEDUP_WINDOW.total_seconds())
            window = F.expr(f"INTERVAL {window_s} SECONDS")
            kept = marked.where(~F.col("_state")).where(
                F.col("prev_landed_at").isNull()
                | (F.col("landed_at") > F.col("prev_landed_at") + window)
            )
            _write_batch(kept.select("envelope_id", "landed_at", "object_name"), f"{work_dir}/out", batch_id)
            # Keep, per payload, its last landing while it can still repeat within the window.
            newest = marked.agg(F.max("landed_at")).first()[0]
            last = marked.groupBy("value_hash").agg(
                F.max(F.struct("landed_at", "envelope_id")).alias("l")
            ).select("value_hash", "l.landed_at", "l.envelope_id")
            if newest is not None:
                last = last.where(F.col("landed_at") >= F.lit(newest) - window)
            _write_batch(last, f"{work_dir}/state", batch_id)
        finally:
            marked.unpersist()

    return write


def start_dedupe(envelopes: DataFrame, work_dir: str):
    """Start the repeat filter over a stream of envelopes; kept rows go to ``work_dir/out``.

    An envelope is kept unless an earlier envelope with the same value landed
    at most 24 hours before it.  The state holds each payload's last landing
    and forgets it once newer landings are more than 24 hours ahead, so it
    stays bounded by the payloads of the last day.
    """
    return (
        envelopes.writeStream.foreachBatch(_dedupe_writer(work_dir))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def kept_envelopes(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(f"{work_dir}/out").select("envelope_id", "landed_at", "object_name")


def stream_dedupe_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes kept after dropping repeats landed within 24 hours of an identical payload."""
    configure(spark)
    work = new_work_dir(spark, "dedupe")
    stream = landing_stream(spark, tables_dir, "rate_envelopes", schemas.RATE_ENVELOPES)
    _run(start_dedupe(stream, work))
    return kept_envelopes(spark, work)


# --- newest rate per currency ----------------------------------------------------------

LATEST_SCHEMA = (
    "foreign_currency string, event_time timestamp, landed_at timestamp, envelope_id bigint, "
    "currency_date date, exchange_rate double"
)


def newest_per_currency(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("event_time", "landed_at", "envelope_id", "currency_date", "exchange_rate"))
    return rows.groupBy("foreign_currency").agg(best.alias("b")).select(
        "foreign_currency", "b.*"
    )


def _latest_rates_writer(state_dir: str, quarantine_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = classify_once(env_ops.classify_envelopes(spread_rows(batch)))
        rows = env_ops.explode_rates(
            classified.withColumn("event_time", F.col("header_ts")).withColumn(
                "currency_date", F.col("header_date")
            ),
            ["event_time", "landed_at", "envelope_id", "currency_date"],
        ).select(
            F.col("code").alias("foreign_currency"), "event_time", "landed_at", "envelope_id",
            "currency_date", F.col("rate").alias("exchange_rate"),
        )
        current = read_state_before(spark, state_dir, batch_id, LATEST_SCHEMA)
        try:
            _write_batch(env_ops.rejected_envelopes(classified), quarantine_dir, batch_id)
            _write_batch(newest_per_currency(current.unionByName(rows)), state_dir, batch_id)
        finally:
            classified.unpersist()

    return write


def start_latest_rates(envelopes: DataFrame, work_dir: str):
    """Start the newest-rate table upserts over a stream of envelopes."""
    return (
        envelopes.writeStream.foreachBatch(
            _latest_rates_writer(f"{work_dir}/table", f"{work_dir}/quarantine")
        )
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def latest_rates_table(spark: SparkSession, work_dir: str) -> DataFrame:
    batches = _batch_dirs(spark, f"{work_dir}/table")
    table = read_state_before(spark, f"{work_dir}/table", max(batches, default=-1) + 1, LATEST_SCHEMA)
    return table.select("foreign_currency", "currency_date", "exchange_rate", "envelope_id")


def stream_latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously maintained newest rate per foreign currency from landed envelopes."""
    configure(spark)
    work = new_work_dir(spark, "latest-rates")
    stream = landing_stream(spark, tables_dir, "rate_envelopes", schemas.RATE_ENVELOPES)
    _run(start_latest_rates(stream, work))
    return latest_rates_table(spark, work)


# --- move alerts -------------------------------------------------------------------------

ALERT_STATE = "foreign_currency string, landed_at timestamp, envelope_id bigint, exchange_rate double"


def _alerts_writer(work_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = env_ops.classify_envelopes(spread_rows(batch))
        rows = env_ops.explode_rates(classified, ["envelope_id", "landed_at"]).select(
            F.col("code").alias("foreign_currency"), "landed_at", "envelope_id",
            F.col("rate").alias("exchange_rate"), F.lit(False).alias("_state"),
        )
        state = read_state_before(spark, f"{work_dir}/state", batch_id, ALERT_STATE).withColumn(
            "_state", F.lit(True)
        )
        both = rows.unionByName(state)
        marked = previous_in_order(
            both, ["foreign_currency"], ["landed_at", "envelope_id"],
            ["envelope_id", "exchange_rate"], F.to_date("landed_at"),
        ).persist()
        try:
            pct = (F.col("exchange_rate") / F.col("prev_exchange_rate") - 1) * 100
            alerts = marked.where(
                ~F.col("_state")
                & F.col("prev_exchange_rate").isNotNull()
                & (F.col("prev_exchange_rate") != 0)
                & (F.abs(pct) >= MOVE_ALERT_PCT)
            ).select(
                "envelope_id", "foreign_currency",
                F.col("prev_envelope_id").alias("prev_envelope_id"),
                F.col("prev_exchange_rate").alias("prev_rate"),
                "exchange_rate", pct.alias("pct_change"),
            )
            _write_batch(alerts, f"{work_dir}/out", batch_id)
            last = marked.groupBy("foreign_currency").agg(
                F.max(F.struct("landed_at", "envelope_id", "exchange_rate")).alias("l")
            ).select("foreign_currency", "l.landed_at", "l.envelope_id", "l.exchange_rate")
            _write_batch(last, f"{work_dir}/state", batch_id)
        finally:
            marked.unpersist()

    return write


def start_move_alerts(envelopes: DataFrame, work_dir: str):
    """Start the move alerts over a stream of envelopes; alerts go to ``work_dir/out``.

    The state is the last landed rate of each currency (one row per currency).
    """
    return (
        envelopes.writeStream.foreachBatch(_alerts_writer(work_dir))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def move_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(f"{work_dir}/out").select(
        "envelope_id", "foreign_currency", "prev_envelope_id", "prev_rate", "exchange_rate", "pct_change"
    )


def stream_rate_move_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for landed daily rates that moved 5 percent or more from the previous landed rate."""
    configure(spark)
    work = new_work_dir(spark, "move-alerts")
    stream = landing_stream(spark, tables_dir, "rate_envelopes", schemas.RATE_ENVELOPES)
    _run(start_move_alerts(stream, work))
    return move_alerts(spark, work)
