"""The daily refresh as one restartable job over captured responses of the rate service.

Every response of the latest-rates feed is a fetch: its body becomes a daily envelope,
the envelope's rates are appended to the rate table under the UTC day of the capture,
and the envelope is archived by that day. The newest envelope and the newest names
document are kept as landed objects. What a micro-batch writes lies in folders of its
own, which a repeated batch writes anew; the archive replaces whole days. So a stop at
any point loses and doubles nothing.

Below the work folder: ``rates``, ``quarantine``, ``archive``, ``landed`` (the newest
folder counts), ``handled`` (responses that are done) and ``checkpoint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.functions.json import is_single_json_document, starts_as_object
from fxlake.operators import envelopes as env_ops
from fxlake.operators import responses as resp_ops
from fxlake.plans.loads import classify_once
from fxlake.session import configure, new_work_dir, stored
from fxlake.sinks import archive
from fxlake.sources.stream import landing_stream
from fxlake.sources.tables import spread_rows
from fxlake.streaming.jobs import _batch_dirs, _run, _write_batch, read_state_before

HANDLED = "response_id bigint, captured_at timestamp, enveloped boolean, batch_id bigint"
LANDED = "feed string, response_id bigint, captured_at timestamp, value string"


def fetched_envelopes(fetches: DataFrame) -> DataFrame:
    """Per fetch: ``response_id``, ``captured_at``, ``enveloped``, and ``value``, the envelope.

    A body that is not one JSON object makes no envelope and stays as it is.
    """
    is_object = is_single_json_document("value") & starts_as_object("value") & F.try_parse_json("value").isNotNull()
    return fetches.select("response_id", "captured_at", F.coalesce(is_object, F.lit(False)).alias("enveloped"), "value", "date_header").select(
        "response_id", "captured_at", "enveloped",
        F.when(F.col("enveloped"), resp_ops.wrap_envelope(F.col("value"), F.col("date_header"))).otherwise(F.col("value")).alias("value"))


def later_than_archived(envelopes: DataFrame, handled: DataFrame) -> DataFrame:
    """The last envelope of each UTC day, unless an earlier batch archived a later one."""
    chosen = archive.latest_per_archive_day(envelopes.where("enveloped"), "captured_at", "response_id")
    before = handled.where("enveloped").groupBy(F.to_date("captured_at").alias("_day")).agg(
        F.max(F.struct("captured_at", "response_id")).alias("_last"))
    return chosen.join(before, F.to_date("captured_at") == F.col("_day"), "left").where(
        F.col("_last").isNull() | (F.struct("captured_at", "response_id") > F.col("_last"))).drop("_day", "_last")


def _refresh_writer(work_dir: str, base_currency: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        handled = spark.createDataFrame([], HANDLED)
        if any(earlier < batch_id for earlier in _batch_dirs(spark, f"{work_dir}/handled")):
            handled = spark.read.schema(HANDLED).parquet(f"{work_dir}/handled").where(F.col("batch_id") < batch_id)

        fetch = (F.col("feed") == "latest") & (F.col("base_currency") == base_currency)
        new = resp_ops.latest_feed_payloads(batch.where(fetch | (F.col("feed") == "currencies")))
        landed = new.unionByName(read_state_before(spark, f"{work_dir}/landed", batch_id, LANDED))
        newest = landed.groupBy("feed").agg(F.max(F.struct("captured_at", "response_id", "value")).alias("b"))
        _write_batch(newest.select("feed", "b.response_id", "b.captured_at", "b.value"), f"{work_dir}/landed", batch_id)

        fetches = batch.where(fetch).dropDuplicates(["response_id"]).join(handled, "response_id", "left_anti")
        envelopes = stored(fetched_envelopes(spread_rows(fetches)))
        archive.archive_daily(
            stored(later_than_archived(envelopes, handled)), f"{work_dir}/archive", "captured_at", "response_id")
        classified = classify_once(env_ops.classify_envelopes(envelopes))
        try:
            rows = env_ops.envelope_rate_rows(
                classified, F.to_date("captured_at"), F.col("captured_at"), base_currency, keep=["captured_at"])
            _write_batch(rows.drop("captured_at"), f"{work_dir}/rates", batch_id, ["ingest_date"])
            rejected = classified.where("status = 'rejected'").select("response_id", "captured_at", "reason", "value")
            _write_batch(rejected, f"{work_dir}/quarantine", batch_id)
        finally:
            classified.unpersist()
        # Last, as it marks the responses as done.
        _write_batch(envelopes.select("response_id", "captured_at", "enveloped"), f"{work_dir}/handled", batch_id)

    return write


def start_daily_refresh(responses: DataFrame, work_dir: str, base_currency: str = env_ops.DEFAULT_BASE):
    """Start the refresh over a stream of captured responses; returns the query.

    A response is known by its ``response_id`` and handled once, in whatever file it comes.
    """
    return (
        responses.writeStream.foreachBatch(_refresh_writer(work_dir, base_currency))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def landed_objects(spark: SparkSession, work_dir: str) -> DataFrame:
    """The newest envelope and names document: ``feed, response_id, captured_at, value``."""
    last = _batch_dirs(spark, f"{work_dir}/landed")[-1]
    return spark.read.schema(LANDED).parquet(f"{work_dir}/landed/batch_id={last}")


def run_daily_refresh(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Refresh from the responses captured since the previous run; returns the whole rate table.

    Pass the same ``work_dir`` again to continue from the previous run; without it, a
    new folder is started.
    """
    configure(spark)
    work = work_dir or new_work_dir(spark, "refresh")
    _run(start_daily_refresh(landing_stream(spark, tables_dir, "rate_responses", schemas.RATE_RESPONSES), work))
    return spark.read.schema(schemas.RATES).parquet(f"{work}/rates").select(*schemas.RATE_COLUMNS)
