"""Streams stopped and restarted over a growing landing folder give the one-run result."""

import datetime as dt

from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.plans.loads import LoadRejected, land_latest_payloads, load_currency_details
from fxlake.sinks.tables import new_name
from fxlake.sources.stream import landing_stream
from fxlake.streaming import jobs


def _split_landing(spark, sf001, workdir, name, clock):
    """The table landed in two parts, split at a landing time (as files arrive)."""
    src = spark.read.parquet(f"{sf001}/{name}.parquet")
    times = sorted(r[0] for r in src.select(clock).collect())
    cut = times[int(len(times) * 0.6)]
    first, second = src.where(F.col(clock) < F.lit(cut)), src.where(F.col(clock) >= F.lit(cut))
    landing = f"{workdir}/landing"
    first.write.parquet(f"{landing}/{name}.parquet")
    return src, second, landing


def test_landing_counts_restart(spark, sf001, workdir):
    src, second, landing = _split_landing(spark, sf001, workdir, "rate_envelopes", "landed_at")
    work = f"{workdir}/counts"
    stream = lambda: landing_stream(spark, landing, "rate_envelopes", schemas.RATE_ENVELOPES)
    jobs.start_landing_counts(stream(), work).awaitTermination()
    second.write.mode("append").parquet(f"{landing}/rate_envelopes.parquet")
    jobs.start_landing_counts(stream(), work).awaitTermination()
    jobs.start_landing_counts(stream(), work).awaitTermination()
    got = {tuple(r) for r in jobs.landing_counts_view(spark, f"{work}/parts").collect()}
    want = src.groupBy(F.date_trunc("hour", "landed_at")).agg(
        F.count("*"), F.count(F.when(F.trim("value") == "", 1)), F.count_distinct("value")
    )
    assert got == {tuple(r) for r in want.collect()}


def test_dedupe_and_latest_restart(spark, sf001, workdir):
    src, second, landing = _split_landing(spark, sf001, workdir, "rate_envelopes", "landed_at")
    stream = lambda: landing_stream(spark, landing, "rate_envelopes", schemas.RATE_ENVELOPES)
    d_work, l_work = f"{workdir}/dedupe", f"{workdir}/latest"
    jobs.start_dedupe(stream(), d_work).awaitTermination()
    jobs.start_latest_rates(stream(), l_work).awaitTermination()
    second.write.mode("append").parquet(f"{landing}/rate_envelopes.parquet")
    jobs.start_dedupe(stream(), d_work).awaitTermination()
    jobs.start_latest_rates(stream(), l_work).awaitTermination()
    kept = jobs.kept_envelopes(spark, d_work)
    one_run = jobs.stream_dedupe_envelopes(spark, sf001)
    assert sorted(r[0] for r in kept.select("envelope_id").collect()) == sorted(
        r[0] for r in one_run.select("envelope_id").collect()
    )
    got = {tuple(r) for r in jobs.latest_rates_table(spark, l_work).collect()}
    assert got == {tuple(r) for r in jobs.stream_latest_rates(spark, sf001).collect()}


def test_land_latest_keeps_other_feeds(spark, sf001, workdir):
    responses = spark.read.parquet(f"{sf001}/rate_responses.parquet")
    root = f"{workdir}/landing"
    land_latest_payloads(responses, root)
    before = {r.feed: r.response_id for r in spark.read.parquet(root).collect()}
    assert set(before) == {"currencies", "latest"}
    latest_only = responses.where("feed = 'latest'").orderBy("captured_at").limit(1)
    land_latest_payloads(latest_only, root)
    after = {r.feed: r.response_id for r in spark.read.parquet(root).collect()}
    assert after["currencies"] == before["currencies"]
    assert after["latest"] == latest_only.first().response_id


def test_invalid_names_document_keeps_dimension(spark, sf001, workdir):
    names = spark.read.parquet(f"{sf001}/name_payloads.parquet")
    table = new_name("dimension")
    load_currency_details(names, table)
    n = spark.table(table).count()
    # Made up for the test: a newer document whose entry lacks most attributes.
    bad = spark.createDataFrame(
        [(1, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc), '{"data": {"USD": {"symbol": "$"}}}')],
        "payload_id bigint, landed_at timestamp, value string",
    )
    try:
        load_currency_details(names.unionByName(bad), table)
        raised = False
    except LoadRejected:
        raised = True
    assert raised
    assert spark.table(table).count() == n > 0


def test_move_alerts_restart(spark, sf001, workdir):
    src, second, landing = _split_landing(spark, sf001, workdir, "rate_envelopes", "landed_at")
    stream = lambda: landing_stream(spark, landing, "rate_envelopes", schemas.RATE_ENVELOPES)
    work = f"{workdir}/alerts"
    jobs.start_move_alerts(stream(), work).awaitTermination()
    second.write.mode("append").parquet(f"{landing}/rate_envelopes.parquet")
    jobs.start_move_alerts(stream(), work).awaitTermination()
    jobs.start_move_alerts(stream(), work).awaitTermination()
    got = sorted(tuple(r) for r in jobs.move_alerts(spark, work).collect())
    want = sorted(tuple(r) for r in jobs.stream_rate_move_alerts(spark, sf001).collect())
    assert got == want and len(got) > 0
