"""The daily refresh and the filling of missing rates; the responses and payloads are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.plans import loads
from fxlake.sinks.archive import read_daily_archive
from fxlake.sinks.tables import append_table, create_table, new_name
from fxlake.streaming import refresh

UTC = dt.timezone.utc


def response(number, hour, value, header="Mon, 01 Jan 2024 23:59:59 GMT", feed="latest", base="INR"):
    captured = dt.datetime(2024, 1, 2, tzinfo=UTC) + dt.timedelta(hours=hour)
    return (number, feed, base, None, captured.date(), captured, 200, header, value)


def test_refresh_continues_and_keeps_the_last_of_each_day(spark, workdir):
    body = lambda rate: json.dumps({"data": {"USD": rate, "EUR": 0.5}})
    first = [response(1, 5, body(1.0)), response(3, 30, body(3.0)), response(4, 6, "no JSON"), response(5, 7, body(9.0), header=None),
             response(6, 8, '{"message": "over the limit"}'), response(7, 9, body(8.0), base="USD"), response(8, 9, '{"data": {}}', feed="currencies")]
    # The second delivery repeats a response and brings an older one of a day that is archived.
    second = [response(1, 5, body(1.0)), response(2, 25, body(2.0)), response(9, 31, '{"data": {"USD": null}}')]
    tables, work = f"{workdir}/landing", f"{workdir}/refresh"
    for rows in (first, second):
        spark.createDataFrame(rows, schemas.RATE_RESPONSES).write.mode("append").parquet(f"{tables}/rate_responses.parquet")
        got = refresh.run_daily_refresh(spark, tables, work)
    again = refresh.run_daily_refresh(spark, tables, work)
    together = refresh.run_daily_refresh(spark, tables)
    rows = sorted(map(tuple, got.collect()))
    assert rows == sorted(map(tuple, again.collect())) == sorted(map(tuple, together.collect()))
    assert sorted((r[4], r[5], str(r[6])) for r in rows) == [
        ("EUR", 0.5, "2024-01-02"), ("EUR", 0.5, "2024-01-03"), ("EUR", 0.5, "2024-01-03"),
        ("USD", 1.0, "2024-01-02"), ("USD", 2.0, "2024-01-03"), ("USD", 3.0, "2024-01-03")]
    assert {(r[0], str(r[2])) for r in rows} == {("EUR/2024-01-01", "2024-01-01"), ("USD/2024-01-01", "2024-01-01")}
    archived = read_daily_archive(spark, f"{work}/archive", "response_id").collect()
    assert {(r["day"], r["response_id"]) for r in archived} == {(2, 6), (3, 9)}
    assert {(r["feed"], r["response_id"]) for r in refresh.landed_objects(spark, work).collect()} == {("latest", 9), ("currencies", 8)}
    rejected = spark.read.parquet(f"{work}/quarantine").select("response_id", "reason").collect()
    assert {r["response_id"] for r in rejected} == {4, 9} and all(r["reason"] for r in rejected)


def test_fill_adds_only_what_is_missing(spark, workdir):
    day = dt.date(2024, 1, 1)
    held = [("USD/2024-01-01", dt.datetime(2024, 1, 2), day, "INR", "USD", 0.01, day),
            ("EUR/2024-01-01", dt.datetime(2024, 1, 2), day, "INR", "EUR", None, day)]
    payload = lambda rates: json.dumps({"data": {"2024-1-1": rates}})
    landed = [dt.datetime(2024, 2, d) for d in (1, 2, 3, 4)]
    payloads = spark.createDataFrame(
        [(1, 1, landed[1], payload({"USD": 5, "EUR": 0.0212345678, "GBP": 3})), (2, 1, landed[0], payload({"EUR": 7, "JPY": 2})),
         (3, 2, landed[2], payload({"USD": 4})), (4, 3, landed[3], payload({"CHF": 4})), (5, 1, landed[3], "{")], schemas.HISTORY_PAYLOADS)
    ranges = spark.createDataFrame([(1, "inr", day, day, landed[0])] * 2 + [(2, "EUR", day, None, landed[0])], schemas.BACKFILL_RANGES)
    table = new_name("filled")
    create_table(spark, table, schemas.RATES, ["ingest_date"], f"{workdir}/rates")
    append_table(spark.createDataFrame(held, schemas.RATES), table)
    run = loads.RunClock(dt.datetime(2024, 3, 1, 5, tzinfo=UTC), dt.date(2024, 3, 1))
    fill = lambda n: loads.fill_missing_rates(payloads, ranges, table, f"{workdir}/quarantine", f"{workdir}/staged{n}", run).collect()
    added = fill(1)
    assert {(r["base_currency"], r["foreign_currency"], r["exchange_rate"]) for r in added} == {
        ("INR", "EUR", 0.021235), ("INR", "GBP", 3.0), ("INR", "JPY", 2.0), ("EUR", "USD", 4.0)}
    assert {(r["uuid"][3:], r["ingest_date"]) for r in added} == {("/2024-1-1", run.run_date)}
    assert fill(2) == []
    assert spark.table(table).count() == len(held) + 4
    assert {r[0] for r in spark.read.parquet(f"{workdir}/quarantine").select("payload_id").collect()} == {5}
