"""Inputs at the edge: constant rates, long error lists, line ends in headers and payloads, other file splits."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fxlake.functions.dates import http_date_to_date
from fxlake.operators import  names
from fxlake.plans import analytics
from fxlake.sinks import archive


@pytest.fixture(scope="module")
def pegged(spark):
    """Made-up observations: EUR never moves, USD alternates."""
    day = dt.date(2020, 1, 1)
    rows = [("INR", code, day + dt.timedelta(i), rate)
            for i in range(260) for code, rate in (("EUR", 1.0), ("USD", 1.0 + i % 2 / 10))]
    return spark.createDataFrame(rows, "base_currency string, foreign_currency string, currency_date date, exchange_rate double")


def test_every_bad_code_is_reported(spark):
    codes = [f"C{i}" for i in range(8)]
    doc = json.dumps({"data": {c: {"name": c} for c in codes}})
    got = names.classify_names(spark.createDataFrame([(1, doc)], "payload_id long, value string")).first()
    assert not got["accepted"] and all(c in got["reason"] for c in codes)


def test_header_with_a_line_end_is_no_date(spark):
    header = "Mon, 01 Jan 2024 10:00:00 GMT"
    df = spark.createDataFrame([(header,), (header + "\n",)], "h string")
    assert [r[0] is not None for r in df.select(http_date_to_date(F.col("h"))).collect()] == [True, False]


def test_archives_keep_line_ends(spark, workdir):
    values = ['{\n  "a": 1\n}', '{"b": 2}\r\n', '{"c": 3}']
    rows = [(i, dt.datetime(2024, 1, 1 + i), v) for i, v in enumerate(values)]
    payloads = spark.createDataFrame(rows, "envelope_id long, landed_at timestamp, value string")
    archive.archive_daily(payloads, f"{workdir}/daily")
    archive.archive_monthly(payloads, f"{workdir}/monthly")
    daily = archive.read_daily_archive(spark, f"{workdir}/daily")
    assert {r["envelope_id"]: r["value"] for r in daily.collect()} == dict(enumerate(values))
    assert sorted(r["value"] for r in archive.read_monthly_archive(spark, f"{workdir}/monthly").collect()) == sorted(values)


def test_sample_does_not_depend_on_splits(spark, sf001):
    whole = analytics.sample_rates_per_currency(spark, sf001).collect()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        split = analytics.sample_rates_per_currency(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert whole and sorted(map(str, whole)) == sorted(map(str, split))
