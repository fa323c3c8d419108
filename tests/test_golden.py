"""The golden data set: a history load, a daily append, and both reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.plans.loads import RunClock, load_historical_rates
from fxlake.sinks.tables import new_name, replace_table

HISTORY = (
    '{"data":{"2022-10-31":{"USD":0.01201234,"EUR":0.01136789,"JPY":1.79876543},'
    '"2023-10-01":{"USD":0.01202468,"GBP":0.00987654,"XXX":1},"2023-11-01":{"USD":0.01199999}}}'
)
ENVELOPE = (
    '{"meta":{"last_updated_at":"Tue, 19 Dec 2023 06:30:00 GMT"},'
    '"data":{"USD":0.0120345,"EUR":0.0110126}}'
)
DIMENSION = [("USD", "US Dollar"), ("EUR", "Euro"), ("GBP", "Pound"), ("JPY", "Yen"), ("CHF", "Franc")]

DAY1 = RunClock(dt.datetime(2023, 12, 18, 6, tzinfo=dt.timezone.utc), dt.date(2023, 12, 18))
DAY2 = RunClock(dt.datetime(2023, 12, 19, 6, tzinfo=dt.timezone.utc), dt.date(2023, 12, 19))


def frames(spark):
    hist = spark.createDataFrame(
        [(1, 10, dt.datetime(2023, 12, 18, tzinfo=dt.timezone.utc), HISTORY)],
        "payload_id bigint, range_id bigint, landed_at timestamp, value string",
    )
    env = spark.createDataFrame(
        [(1, "rate_data.json", dt.datetime(2023, 12, 19, tzinfo=dt.timezone.utc), ENVELOPE)],
        "envelope_id bigint, object_name string, landed_at timestamp, value string",
    )
    dim = spark.createDataFrame(
        [(c, None, n, None, 2, 0, c, None) for c, n in DIMENSION], schemas.CURRENCIES
    )
    return hist, env, dim


def test_failed_replace_keeps_table(spark, workdir):
    hist, env, _ = frames(spark)
    table, quarantine = new_name("rates"), f"{workdir}/q"
    load_historical_rates(hist, table, quarantine, DAY1)
    failing = spark.table(table).withColumn("uuid", F.raise_error(F.lit("simulated failure")).cast("string"))
    with pytest.raises(Exception, match="simulated failure"):
        replace_table(failing, table)
    assert spark.table(table).count() == 7
