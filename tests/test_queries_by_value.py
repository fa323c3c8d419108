"""Registered steps and models against plain Python over the landed tables."""

import datetime as dt
import json
import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fxlake.operators.envelopes import classify_envelopes
from fxlake.operators.history import classify_history
from fxlake.operators.names import classify_names
from fxlake.plans import analytics, loads, steps
from fxlake.sources.tables import read_table
from fxlake.streaming import jobs


@pytest.fixture(scope="module")
def payloads(spark, sf001):
    """Documents that load, parsed by Python's own JSON reader; which ones load is tested elsewhere."""

    def parsed(table, classify, key, status="status = 'loaded'"):
        rows = classify(read_table(spark, sf001, table)).where(status).select(key, "landed_at", "value").collect()
        return [(r[0], r[1], r[2]) for r in rows]

    return {
        "envelopes": [(k, json.loads(v)) for k, _, v in parsed("rate_envelopes", classify_envelopes, "envelope_id")],
        "history": parsed("history_payloads", lambda t: classify_history(t).withColumn("value", F.col("scrubbed")), "payload_id"),
        "names": [(k, json.loads(v)) for k, _, v in parsed("name_payloads", classify_names, "payload_id", "accepted")],
    }


def history_rates(payloads):
    for key, _, text in payloads["history"]:
        document = json.loads(text)
        for part in [document] if "data" in document else map(json.loads, document.values()):
            for day, rates in part["data"].items():
                yield from ((key, day, code, round(float(rate), 6)) for code, rate in rates.items())


def test_daily_rates(spark, sf001, payloads):
    want = sorted((k, code, float(rate)) for k, e in payloads["envelopes"] for code, rate in e["data"].items())
    assert sorted(map(tuple, steps.flatten_daily_rates(spark, sf001).collect())) == want != []
    tagged = steps.tag_base_currency(spark, sf001).collect()
    assert sorted(r[:2] for r in tagged) == [w[:2] for w in want] and {r[2] for r in tagged} == {"INR"}
    stamped = steps.stamp_fetch_time(spark, sf001).collect()
    times = {r["fetch_timestamp"] for r in stamped}
    assert len(stamped) == len(want) and len(times) == 1 and times.pop().microsecond == 0


def test_historical_rates(spark, sf001, payloads):
    want = sorted(history_rates(payloads))
    got = steps.flatten_historical_rates(spark, sf001).collect()
    assert sorted((r[0], r[1], r[3], r[4]) for r in got) == want != []
    assert all(r["currency_date"] == dt.date(*map(int, r["date_key"].split("-"))) for r in got)


def test_currency_details(spark, sf001, payloads):
    want = sorted((k, code, entry["name"] or "", entry["symbol"] or "") for k, e in payloads["names"] for code, entry in e["data"].items())
    got = steps.flatten_currency_details(spark, sf001).collect()
    assert sorted((r["payload_id"], r["currency_code"], r["name"] or "", r["symbol"] or "") for r in got) == want != []


def test_report_columns(spark, sf001):
    names = defaultdict(list)
    for r in read_table(spark, sf001, "currency_details").collect():
        names[r["currency_code"]].append(r["name"])
    want = sorted(map(str, (
        (r["foreign_currency"], name, r["currency_date"], r["exchange_rate"])
        for r in read_table(spark, sf001, "fx_rates").collect() for name in names.get(r["foreign_currency"], []))))
    assert sorted(str(tuple(r)) for r in steps.project_report_columns(spark, sf001).collect()) == want != []


def test_rebuilt_table_holds_history_and_daily_rates(spark, sf001, payloads):
    want = [f"{code}/{day}" for _, day, code, _ in history_rates(payloads)]
    got = [r["uuid"] for r in loads.run_rebuild_rates_table(spark, sf001).select("uuid").collect()]
    daily = [r["uuid"] for r in steps.derive_rate_key(spark, sf001).select("uuid").collect()]
    assert sorted(got) == sorted(want + daily)


def test_error_windows(spark, sf001):
    want = defaultdict(lambda: [0, 0])
    for r in read_table(spark, sf001, "rate_responses").select("feed", F.to_date("captured_at").alias("day"), "status_code").collect():
        want[r["feed"], r["day"]][0] += 1
        want[r["feed"], r["day"]][1] += r["status_code"] is not None and r["status_code"] != 200
    got = jobs.stream_response_error_windows(spark, sf001).withColumn("day", F.to_date("window_start")).collect()
    assert {(r["feed"], r["day"]): [r["n_responses"], r["n_errors"]] for r in got} == dict(want)


def test_anomaly_scores(spark, sf001):
    rows = analytics.rate_anomaly_model(spark, sf001).toPandas().sort_values(["base_currency", "foreign_currency", "currency_date"])
    key = ["base_currency", "foreign_currency"]
    returns = rows.groupby(key)["exchange_rate"].transform(lambda s: s.map(math.log).diff())
    assert (rows["log_return"].isna() == returns.isna()).all() and (rows["log_return"] - returns).abs().max() < 1e-9
    market = returns.groupby([rows["base_currency"], rows["currency_date"]]).transform("mean")
    assert (market - rows["market_return"]).abs().max() < 1e-9
    rows["r"], rows["m"] = returns, market
    checked = 0
    for _, series in rows.groupby(key):
        both = series.dropna(subset=["r"])
        if len(both) < 200 or both["r"].std() == 0:
            continue
        spread = series["m"].var()
        beta = both["r"].cov(both["m"]) / spread
        expected = both["r"].mean() - beta * series["m"].mean() + beta * both["m"]
        assert (expected - both["expected_return"]).abs().max() < 1e-9
        checked += 1
    assert checked > 0 and (rows["is_anomaly"] == (rows["score"] > 4)).all()
