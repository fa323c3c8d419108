import datetime as dt
import json

import pytest

from fxlake.operators.envelopes import classify_envelopes, envelope_rate_rows
from fxlake.operators.history import classify_history

CLOCK = dt.datetime(2023, 12, 19, 6, 30, 15, 123456, tzinfo=dt.timezone.utc)
RUN = dt.date(2023, 12, 19)


def envelopes(spark, values):
    rows = [(i, f"obj-{i}", dt.datetime(2023, 12, 19, tzinfo=dt.timezone.utc), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "envelope_id bigint, object_name string, landed_at timestamp, value string")


def load(spark, values):
    c = classify_envelopes(envelopes(spark, values))
    return envelope_rate_rows(c, RUN, CLOCK).collect()


def status(spark, values):
    c = classify_envelopes(envelopes(spark, values))
    return [r.status for r in c.orderBy("envelope_id").collect()]


def test_single_currency(spark):
    rows = load(spark, ['{"meta": {"last_updated_at": "Fri, 01 Jan 2023 12:00:00 UTC"}, "data": {"USD": 1.0}}'])
    assert len(rows) == 1
    r = rows[0]
    assert (r.foreign_currency, r.exchange_rate, r.uuid) == ("USD", 1.0, "USD/2023-01-01")
    assert r.currency_date == dt.date(2023, 1, 1) and r.base_currency == "INR"
    assert r.fetch_timestamp == dt.datetime(2023, 12, 19, 6, 30, 15)
    assert r.ingest_date == RUN


def test_empty_document(spark):
    assert load(spark, ["{}"]) == []


def test_rounding(spark):
    rows = load(spark, ['{"meta": {"last_updated_at": "Fri, 01 Jan 2023 12:00:00 UTC"}, "data": {"USD": 1.23456789}}'])
    assert rows[0].exchange_rate == 1.234568


DATED = '"meta": {"last_updated_at": "Tue, 19 Dec 2023 06:30:00 GMT"}'


@pytest.mark.parametrize(
    "value,expected",
    [
        ('{"data": {"USD": 1}}', "undated"),
        ('{"meta": {}, "data": {"USD": 1}}', "undated"),
        ('{"meta": {"last_updated_at": null}, "data": {"USD": "x"}}', "undated"),
        ('{"meta": {"last_updated_at": ""}, "data": {"USD": 1}}', "undated"),
        ("{" + DATED + "}", "empty"),
        ("{" + DATED + ', "data": {}}', "empty"),
        ('{"meta": null, "data": {"USD": 1}}', "rejected"),
        ("[1, 2]", "rejected"),
        ("{" + DATED + ', "data": null}', "rejected"),
        ('{"meta": {"last_updated_at": "Tue, 19 Dec 2023', "rejected"),
        ("{" + DATED + ', "data": {"USD": 1}} {"data": {}}', "rejected"),
        ("{" + DATED + ', "data": {"USD": null}}', "rejected"),
        ("{" + DATED + ', "data": {"USD": "1.5"}}', "rejected"),
        ("{" + DATED + ', "data": {"USD": true}}', "rejected"),
        ('{"meta": {"last_updated_at": "2023-12-19T06:30:00Z"}, "data": {"USD": 1}}', "rejected"),
        ('{"meta": {"last_updated_at": "Tue, 19 Dec 2023 06:30:00 +0530"}, "data": {"USD": 1}}', "rejected"),
        ("   ", "blank"),
        ("", "blank"),
        ("{" + DATED + ', "data": {"USD": 1, "usd": 2, "EUR ": 3}}', "loaded"),
        ("{" + DATED + ', "data": {"a:STRING": 1.5, "b`: VOID": 2}}', "loaded"),
        ("{" + DATED + ', "data": {"a:STRING": 1.5, "b`: DOUBLE": null}}', "rejected"),
    ],
)
def test_edge_cases(spark, value, expected):
    assert status(spark, [value]) == [expected]


def test_bundle_keys_may_hold_any_text(spark):
    bundle = json.dumps({"2023-01-01T00:00": json.dumps({"data": {"2023-01-01": {"x: STRING": 1.5}}})})
    mixed = json.dumps({"2023-01-01T00:00": 1})
    df = spark.createDataFrame([(1, bundle), (2, mixed)], "payload_id bigint, value string")
    got = [(r.form, r.status) for r in classify_history(df).orderBy("payload_id").collect()]
    assert got == [("bundle", "loaded"), (None, "rejected")]


def test_repeated_key_keeps_last(spark):
    rows = load(spark, ["{" + DATED + ', "data": {"USD": 1, "USD": 2}}'])
    assert [(r.foreign_currency, r.exchange_rate) for r in rows] == [("USD", 2.0)]


def test_codes_verbatim(spark):
    rows = load(spark, ["{" + DATED + ', "data": {"usd": 1, "EUR ": 3}}'])
    assert sorted(r.uuid for r in rows) == ["EUR /2023-12-19", "usd/2023-12-19"]


def test_quarantine_reason(spark):
    c = classify_envelopes(envelopes(spark, ["{" + DATED + ', "data": {"USD": null}}']))
    r = c.select("status", "reason").first()
    assert r.status == "rejected" and "rate" in r.reason


def test_no_python_in_plan(spark):
    c = classify_envelopes(envelopes(spark, ["{" + DATED + ', "data": {"USD": 1}}']))
    plan = envelope_rate_rows(c, RUN, CLOCK)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
