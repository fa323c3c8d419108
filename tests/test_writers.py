"""Writers: reruns, archives, incremental and streaming loads against batch results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlake import schemas
from fxlake.operators.envelopes import classify_envelopes, envelope_rate_rows
from fxlake.plans import steps
from fxlake.plans.loads import RunClock, load_daily_rates
from fxlake.sinks import archive, tables
from fxlake.sources.tables import read_table
from fxlake.streaming import jobs

RUN = RunClock(dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc), dt.date(2024, 1, 2))


def test_append_twice_doubles(spark, sf001, workdir):
    env = read_table(spark, sf001, "rate_envelopes")
    table = tables.new_name("rates")
    load_daily_rates(env, table, f"{workdir}/q", RUN)
    n1 = spark.table(table).count()
    load_daily_rates(env, table, f"{workdir}/q", RUN)
    assert spark.table(table).count() == 2 * n1 > 0
    q = spark.read.parquet(f"{workdir}/q")
    assert q.count() > 0 and q.where(F.col("reason").isNull()).count() == 0


def test_archive_daily_last_copy_wins(spark, workdir):
    rows = [
        (1, "a", dt.datetime(2023, 1, 5, 1, tzinfo=dt.timezone.utc), "first"),
        (2, "b", dt.datetime(2023, 1, 5, 23, tzinfo=dt.timezone.utc), "second"),
        (3, "c", dt.datetime(2023, 1, 6, 0, tzinfo=dt.timezone.utc), ""),
    ]
    env = spark.createDataFrame(rows, schemas.RATE_ENVELOPES)
    root = f"{workdir}/archive"
    archive.archive_daily(env, root)
    archive.archive_daily(env, root)
    got = sorted(tuple(r) for r in archive.read_daily_archive(spark, root).collect())
    assert got == [(2023, 1, 5, 2, "second"), (2023, 1, 6, 3, "")]
    assert os.path.isdir(f"{root}/year=2023/month=01/day=05")


def test_archive_monthly_appends(spark, workdir):
    rows = [
        (1, "a", dt.datetime(2023, 1, 5, tzinfo=dt.timezone.utc), "x"),
        (2, "b", dt.datetime(2023, 1, 20, tzinfo=dt.timezone.utc), "x"),
        (3, "c", dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc), "  "),
    ]
    env = spark.createDataFrame(rows, schemas.RATE_ENVELOPES)
    root = f"{workdir}/monthly"
    archive.archive_monthly(env, root)
    assert sorted(tuple(r) for r in archive.read_monthly_archive(spark, root).collect()) == [
        (2023, 1, "x"), (2023, 1, "x")
    ]
    archive.archive_monthly(env, root)
    assert archive.read_monthly_archive(spark, root).count() == 4
    assert os.path.isdir(f"{root}/year=2023/month=01")


def test_incremental_equals_batch(spark, sf001, workdir):
    env = spark.read.parquet(f"{sf001}/rate_envelopes.parquet")
    landing = f"{workdir}/landing"
    first, second = env.where("envelope_id % 2 = 0"), env.where("envelope_id % 2 = 1")
    first.write.parquet(f"{landing}/rate_envelopes.parquet")
    stream = lambda: spark.readStream.schema(schemas.RATE_ENVELOPES).parquet(f"{landing}/rate_envelopes.parquet")
    out, q, ck = f"{workdir}/out", f"{workdir}/q", f"{workdir}/ck"
    jobs.start_daily_incremental(stream(), out, q, ck, RUN).awaitTermination()
    second.write.mode("append").parquet(f"{landing}/rate_envelopes.parquet")
    jobs.start_daily_incremental(stream(), out, q, ck, RUN).awaitTermination()
    jobs.start_daily_incremental(stream(), out, q, ck, RUN).awaitTermination()
    got = spark.read.parquet(out).select(*schemas.RATE_COLUMNS)
    want = envelope_rate_rows(classify_envelopes(env), RUN.run_date, RUN.clock)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_load_continues_and_skips_redelivered_objects(spark, sf001, workdir):
    env = spark.read.parquet(f"{sf001}/rate_envelopes.parquet")
    landed = f"{workdir}/rate_envelopes.parquet"
    env.where("envelope_id % 2 = 0").write.parquet(landed)
    first = jobs.load_daily_incremental(spark, workdir, f"{workdir}/job").count()
    env.where("envelope_id % 2 = 0").write.mode("append").parquet(landed)
    assert jobs.load_daily_incremental(spark, workdir, f"{workdir}/job").count() == first > 0
    env.write.mode("append").parquet(landed)
    got = jobs.load_daily_incremental(spark, workdir, f"{workdir}/job").select("uuid", "exchange_rate")
    want = envelope_rate_rows(classify_envelopes(env), RUN.run_date, RUN.clock).select("uuid", "exchange_rate")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_dedupe_matches_brute_force(spark, sf001):
    got = {r.envelope_id for r in jobs.stream_dedupe_envelopes(spark, sf001).collect()}
    env = spark.read.parquet(f"{sf001}/rate_envelopes.parquet").toPandas()
    env = env[env["value"].str.strip() != ""].sort_values(["landed_at", "envelope_id"])
    last, keep = {}, set()
    for r in env.itertuples():
        prev = last.get(r.value)
        if prev is None or (r.landed_at - prev).total_seconds() > 24 * 3600:
            keep.add(r.envelope_id)
        last[r.value] = r.landed_at
    assert got == keep


def test_stream_alerts_match_batch(spark, sf001):
    got = {(r.envelope_id, r.foreign_currency): r.prev_envelope_id
           for r in jobs.stream_rate_move_alerts(spark, sf001).collect()}
    env = spark.read.parquet(f"{sf001}/rate_envelopes.parquet")
    rows = envelope_rate_rows(classify_envelopes(env), RUN.run_date, RUN.clock, keep=["envelope_id", "landed_at"])
    pdf = rows.toPandas().sort_values(["landed_at", "envelope_id"])
    prev, want = {}, {}
    for r in pdf.itertuples():
        p = prev.get(r.foreign_currency)
        if p is not None and p[1] != 0 and abs(r.exchange_rate / p[1] - 1) * 100 >= 5:
            want[(r.envelope_id, r.foreign_currency)] = p[0]
        prev[r.foreign_currency] = (r.envelope_id, r.exchange_rate)
    assert got == want


def test_stream_counts_match_batch(spark, sf001):
    got = {r.window_start: (r.n_envelopes, r.n_blank, r.n_distinct_values)
           for r in jobs.stream_landing_counts(spark, sf001).collect()}
    env = spark.read.parquet(f"{sf001}/rate_envelopes.parquet")
    want = env.groupBy(F.date_trunc("hour", "landed_at").alias("w")).agg(
        F.count("*"), F.count(F.when(F.trim("value") == "", 1)), F.count_distinct("value")
    ).collect()
    assert got == {r[0]: (r[1], r[2], r[3]) for r in want}


def test_stream_latest_rates_match_batch(spark, sf001):
    got = {r.foreign_currency: (r.envelope_id, r.exchange_rate)
           for r in jobs.stream_latest_rates(spark, sf001).collect()}
    env = spark.read.parquet(f"{sf001}/rate_envelopes.parquet")
    c = classify_envelopes(env).where("status = 'loaded'")
    rows = c.select("header_ts", "landed_at", "envelope_id", F.inline("rates"))
    best = rows.groupBy("code").agg(F.max(F.struct("header_ts", "landed_at", "envelope_id", "rate")).alias("b"))
    want = {r.code: (r.b.envelope_id, r.b.rate) for r in best.collect()}
    assert got == want


def test_merge_paths_agree_with_python(spark, sf001, workdir):
    from fxlake.plans import loads

    env = read_table(spark, sf001, "rate_envelopes")
    fx = read_table(spark, sf001, "fx_rates")
    one = tables.new_name("one")
    loads.merge_daily_into_rates(env, one, f"{workdir}/q1", RUN, base_rates=fx)
    two = tables.new_name("two")
    loads.build_merged_table(fx, two)
    loads.merge_daily_into_rates(env, two, f"{workdir}/q2", RUN)
    a, b = loads.read_merged_table(spark, one), loads.read_merged_table(spark, two)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    new = envelope_rate_rows(classify_envelopes(env), RUN.run_date, RUN.clock, keep=["envelope_id", "landed_at"]).toPandas()
    old = fx.where("currency_date IS NOT NULL AND exchange_rate IS NOT NULL").toPandas()
    key = ["base_currency", "foreign_currency", "currency_date"]
    old = old.sort_values(["fetch_timestamp", "ingest_date", "exchange_rate", "uuid"]).groupby(key).tail(1)
    new = new.sort_values(["landed_at", "envelope_id"]).groupby(key).tail(1)
    want = {tuple(r[k] for k in key): r["exchange_rate"] for _, r in old.iterrows()}
    want.update({tuple(r[k] for k in key): r["exchange_rate"] for _, r in new.iterrows()})
    got = {(r.base_currency, r.foreign_currency, r.currency_date): r.exchange_rate for r in a.collect()}
    assert got == want


def test_tables_append_replace_and_overwrite_partitions(spark):
    schema = T.StructType().add("v", "integer").add("month", "string")
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    read = lambda: sorted(map(tuple, spark.table(name).collect()))
    name = tables.new_name("months")
    tables.create_table(spark, name, schema, ["month"])
    assert read() == []
    tables.append_table(rows((1, "a"), (2, "b"), (3, "c")), name)
    tables.append_table(rows((1, "a")), name)
    assert read() == [(1, "a"), (1, "a"), (2, "b"), (3, "c")]
    tables.overwrite_partitions(spark.table(name).where("month = 'a'").withColumn("v", F.col("v") + 7), name)
    assert read() == [(2, "b"), (3, "c"), (8, "a"), (8, "a")]
    before = spark.table(name)
    tables.replace_table(spark.table(name).where("month <> 'c'").distinct(), name)
    assert read() == [(2, "b"), (8, "a")] and before.count() == 4
    tables.create_table(spark, name, schema, ["month"])
    tables.append_table(rows((9, "c")), name)
    assert read() == [(2, "b"), (8, "a"), (9, "c")]


def test_typed_table_holds_declared_types_and_values(spark, sf001):
    got = steps.sink_create_typed(spark, sf001)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in schemas.RATES]
    env = read_table(spark, sf001, "rate_envelopes")
    want = envelope_rate_rows(classify_envelopes(env), RUN.run_date, RUN.clock)
    values = ["uuid", "currency_date", "base_currency", "foreign_currency", "exchange_rate"]
    assert sorted(map(str, got.select(values).collect())) == sorted(map(str, want.select(values).collect()))


def test_payloads_without_a_header_date_are_dropped(spark, workdir):
    """Made-up payloads with missing, null and empty dates, and texts that are no JSON object."""
    values = {
        1: '{"meta": {"last_updated_at": "Tue, 02 Jan 2024 23:59:59 GMT"}, "data": {}}', 2: '{"data": {"USD": 1}}',
        3: '{"meta": null}', 4: '{"meta": {"last_updated_at": null}}', 5: '{"meta": {"last_updated_at": ""}}', 6: "no JSON", 7: None,
        8: '{"meta": {"last_updated_at": "some day"}}', 9: '{"meta": {"last_updated_at": "  "}}', 10: '["meta"]', 11: "", 12: '{"meta": {"last'}
    spark.createDataFrame([(k, f"o{k}", None, v) for k, v in values.items()], schemas.RATE_ENVELOPES).write.parquet(
        f"{workdir}/rate_envelopes.parquet")
    assert {r["envelope_id"] for r in steps.drop_undated_payloads(spark, workdir).collect()} == {1, 8}


def test_two_documents_of_a_bundle_that_repeat_a_date_give_two_rows(spark, workdir):
    """Made up: repeats stay, as they do between payloads."""
    from fxlake.operators.history import classify_history, history_rate_rows

    inner = '{\\"data\\": {\\"2024-01-02\\": {\\"USD\\": 0.5}}}'
    bundle = spark.createDataFrame([(1, 1, None, f'{{"2024-01-02": "{inner}", "2024-01-03": "{inner}"}}')], schemas.HISTORY_PAYLOADS)
    assert [r["uuid"] for r in history_rate_rows(classify_history(bundle), RUN.run_date, RUN.clock).collect()] == ["USD/2024-01-02"] * 2


def test_monthly_archive_has_few_files(spark, workdir):
    rows = [(i, "a", dt.datetime(2023, 1 + i % 3, 1 + i % 28, tzinfo=dt.timezone.utc), f"v{i}") for i in range(300)]
    archive.archive_monthly(spark.createDataFrame(rows, schemas.RATE_ENVELOPES).repartition(40), f"{workdir}/monthly")
    files = [f for _, _, names in os.walk(f"{workdir}/monthly") for f in names if f.startswith("part-")]
    assert len(files) <= 3 + 8
