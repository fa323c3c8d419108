"""Queries without a SQL statement, checked against plain-Python versions."""

import datetime as dt
import json
import math
import os
import random
import re
import unicodedata
from collections import defaultdict, deque

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fxlake.operators.envelopes import classify_envelopes, envelope_rate_rows
from fxlake.operators.history import classify_history
from fxlake.plans import analytics, payload_checks, responses

HEADER = re.compile(
    r"^(?:mon|tue|wed|thu|fri|sat|sun), (\d{1,2} [a-z]{3} \d{4} \d{1,2}:\d{1,2}:\d{1,2}) (?:gmt|utc)$",
    re.IGNORECASE,
)


def py_header(text):
    m = HEADER.match(text)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%d %b %Y %H:%M:%S").date()
    except ValueError:
        return None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def py_envelope(value):
    if value is None or value.strip() == "":
        return "blank", 0
    try:
        obj = json.loads(value)
    except ValueError:
        return "rejected", 0
    if not isinstance(obj, dict):
        return "rejected", 0
    if "meta" not in obj:
        return "undated", 0
    meta = obj["meta"]
    if not isinstance(meta, dict):
        return "rejected", 0
    lu = meta.get("last_updated_at")
    if lu is None or lu == "":
        return "undated", 0
    if not isinstance(lu, str) or py_header(lu) is None:
        return "rejected", 0
    if "data" not in obj:
        return "empty", 0
    data = obj["data"]
    if not isinstance(data, dict) or not all(is_number(v) for v in data.values()):
        return "rejected", 0
    return ("loaded", len(data)) if data else ("empty", 0)


def py_scrub(text):
    return "".join(
        c for c in text if c == " " or unicodedata.category(c)[0] not in ("C", "Z")
    )


def py_payload_days(obj):
    if not isinstance(obj, dict) or "data" not in obj or not isinstance(obj["data"], dict):
        return None
    if not all(isinstance(d, dict) for d in obj["data"].values()):
        return None
    return obj["data"]


def py_history(value):
    """(form, status, n_dates, n_rates) of one history payload."""
    try:
        obj = json.loads(py_scrub(value))
    except ValueError:
        return None, "rejected", 0, 0
    docs = []
    if isinstance(obj, dict) and "data" in obj:
        form, days = "payload", py_payload_days(obj)
        docs = [days] if days is not None else None
    elif isinstance(obj, dict) and all(isinstance(v, str) for v in obj.values()):
        form = "bundle"
        for text in obj.values():
            try:
                days = py_payload_days(json.loads(text))
            except ValueError:
                days = None
            if days is None:
                docs = None
                break
            docs.append(days)
    else:
        docs = None
    if docs is None:
        return None, "rejected", 0, 0
    keys, pairs = set(), set()
    for days in docs:
        for k, codes in days.items():
            if not re.match(r"^\d{4}-\d{1,2}-\d{1,2}$", k):
                return form, "rejected", 0, 0
            try:
                dt.datetime.strptime(k, "%Y-%m-%d")
            except ValueError:
                return form, "rejected", 0, 0
            if not all(is_number(v) for v in codes.values()):
                return form, "rejected", 0, 0
            if codes:
                keys.add(k)
            pairs.update((k, c) for c in codes)
    if not pairs:
        return form, "empty", 0, 0
    return form, "loaded", len(keys), len(pairs)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_envelopes_against_python(spark, tables_dir):
    env = spark.read.parquet(f"{tables_dir}/rate_envelopes.parquet")
    got = {
        r.envelope_id: (r.status, r.n)
        for r in classify_envelopes(env)
        .select("envelope_id", "status", F.coalesce(F.size("rates"), F.lit(0)).alias("n"))
        .collect()
    }
    for r in env.collect():
        status, n = py_envelope(r.value)
        assert got[r.envelope_id] == (status, n if status == "loaded" else 0), r.envelope_id


def test_history_against_python(spark, tables_dir):
    got = {
        r.payload_id: (r.form, r.status, r.n_dates, r.n_rates)
        for r in payload_checks.validate_history_payloads(spark, tables_dir).collect()
    }
    for r in spark.read.parquet(f"{tables_dir}/history_payloads.parquet").collect():
        assert got[r.payload_id] == py_history(r.value), r.payload_id


def _observations(spark, tables_dir):
    return analytics._obs(spark, tables_dir).toPandas().sort_values(
        ["base_currency", "foreign_currency", "currency_date"]
    )


def test_streaks_and_ewma(spark, tables_dir):
    obs = _observations(spark, tables_dir)
    streaks = {(r.base_currency, r.foreign_currency): tuple(r)[2:]
               for r in analytics.rate_change_streaks(spark, tables_dir).collect()}
    ewma = {(r.base_currency, r.foreign_currency, r.currency_date): r.ewma
            for r in analytics.ewma_rates(spark, tables_dir).collect()}
    assert len(ewma) == len(obs)
    for key, g in obs.groupby(["base_currency", "foreign_currency"]):
        rates, dates = list(g.exchange_rate), list(g.currency_date)
        best = {"rise": (0, None), "fall": (0, None)}
        run = {"rise": 0, "fall": 0}
        for i in range(1, len(rates)):
            for kind, moved in (("rise", rates[i] > rates[i - 1]), ("fall", rates[i] < rates[i - 1])):
                run[kind] = run[kind] + 1 if moved else 0
                if run[kind] > best[kind][0]:
                    best[kind] = (run[kind], dates[i])
        assert streaks[key] == (best["rise"][0], best["rise"][1], best["fall"][0], best["fall"][1])
        e = None
        for d, r in zip(dates, rates):
            e = r if e is None else 0.1 * r + 0.9 * e
            assert math.isclose(ewma[key + (d,)], e, rel_tol=1e-12)


def _py_graph(fx):
    nodes = set(fx.base_currency.dropna()) | set(fx.foreign_currency.dropna())
    adj = defaultdict(set)
    for b, f, r in zip(fx.base_currency, fx.foreign_currency, fx.exchange_rate):
        if b is not None and f is not None and r is not None and r > 0 and b != f:
            adj[b].add(f)
            adj[f].add(b)
    return nodes, adj


def test_components_and_reachability(spark, tables_dir):
    fx = pd.read_parquet(f"{tables_dir}/fx_rates.parquet")
    nodes, adj = _py_graph(fx)
    comp = {}
    for n in sorted(nodes):
        if n in comp:
            continue
        seen, todo = {n}, [n]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        label = min(seen)
        for m in seen:
            comp[m] = (label, len(seen))
    got = {r.currency: (r.component, r.component_size)
           for r in analytics.currency_graph_components(spark, tables_dir).collect()}
    assert got == comp
    hops, q = {"INR": 0}, deque(["INR"])
    while q:
        n = q.popleft()
        for m in adj[n]:
            if m not in hops:
                hops[m] = hops[n] + 1
                q.append(m)
    got = {r.currency: r.hops for r in analytics.conversion_reachability(spark, tables_dir).collect()}
    assert got == (hops if "INR" in nodes else {})


def test_approximate_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    fx = pd.read_parquet(f"{d}/fx_rates.parquet")
    n_total = len(fx)
    q = {r.foreign_currency: r for r in analytics.approx_rate_quantiles(spark, d).collect()}
    for code, g in fx.dropna(subset=["exchange_rate"]).groupby("foreign_currency"):
        values = sorted(g.exchange_rate)
        n = len(values)
        assert q[code].n_rows == n
        for target, got in ((0.5, q[code].p50), (0.9, q[code].p90)):
            want_pos = math.ceil(target * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - want_pos) <= 0.01 * n + 1 for p in positions)
    hh = {r.foreign_currency: r for r in analytics.heavy_hitter_currencies(spark, d).collect()}
    counts = fx.groupby("foreign_currency").size()
    for code, c in counts.items():
        if c >= 0.05 * n_total:
            assert code in hh and abs(hh[code].approx_count - c) <= 0.001 * n_total
        if c < 0.045 * n_total:
            assert code not in hh
    ad = {r.ingest_date: r for r in analytics.approx_distinct_keys(spark, d).collect()}
    for day, g in fx.groupby("ingest_date"):
        for got, exact in ((ad[day].approx_keys, g.uuid.nunique()),
                           (ad[day].approx_series, len(g.groupby(["base_currency", "foreign_currency"])))):
            assert abs(got - exact) <= (2 if exact < 40 else 0.05 * exact)
        assert ad[day].n_rows == len(g)


def test_sample_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    a = analytics.sample_rates_per_currency(spark, d)
    b = analytics.sample_rates_per_currency(spark, d)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    counts = spark.read.parquet(f"{d}/fx_rates.parquet").groupBy("foreign_currency").count().collect()
    sampled = dict(a.groupBy("foreign_currency").count().collect())
    for code, n in counts:
        if n >= 10_000:
            k = sampled.get(code, 0)
            assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n)
    fx = spark.read.parquet(f"{d}/fx_rates.parquet")
    assert a.exceptAll(fx).count() == 0


def test_backfill_against_python(spark, tables_dir):
    ranges = pd.read_parquet(f"{tables_dir}/backfill_ranges.parquet").drop_duplicates(
        ["range_id", "base_currency", "start_date", "end_date"])
    resp = pd.read_parquet(f"{tables_dir}/rate_responses.parquet")
    resp = resp[resp.feed == "historical"]
    delivered = defaultdict(int)
    attempts = defaultdict(int)
    for r in resp.itertuples():
        attempts[(r.range_id, r.request_date)] += 1
        try:
            body = json.loads(r.value)
        except ValueError:
            continue
        data = body.get("data") if isinstance(body, dict) else None
        ok = r.status_code == 200 and isinstance(data, dict) and any(
            isinstance(v, dict) and _key_date(k) == r.request_date for k, v in data.items()
        )
        if ok:
            delivered[(r.range_id, r.request_date)] += 1
    want_cov, want_retry = {}, {}
    for r in ranges.itertuples():
        if pd.isna(r.end_date) or r.start_date > r.end_date:
            continue
        days = pd.date_range(r.start_date, r.end_date).date
        states = []
        for d in days:
            key = (r.range_id, d)
            state = "ok" if delivered[key] else ("error" if attempts[key] else "missing")
            states.append(state)
            if state != "ok":
                want_retry[key] = (r.base_currency, state, attempts[key])
        want_cov[r.range_id] = (len(days), states.count("ok"), states.count("error"),
                                states.count("missing"), states.count("ok") == len(days))
    got = {r.range_id: tuple(r)[2:] for r in responses.backfill_coverage(spark, tables_dir).collect()}
    assert got == want_cov
    got = {(r.range_id, r.request_date): (r.base_currency, r.reason, r.n_attempts)
           for r in responses.backfill_retry_dates(spark, tables_dir).collect()}
    assert got == want_retry


def _key_date(k):
    if not re.match(r"^\d{4}-\d{1,2}-\d{1,2}$", k):
        return None
    try:
        return dt.datetime.strptime(k, "%Y-%m-%d").date()
    except ValueError:
        return None


def test_wrap_and_bundle_decode(spark, tables_dir):
    resp = {r.response_id: r for r in spark.read.parquet(f"{tables_dir}/rate_responses.parquet").collect()}
    for r in responses.wrap_rate_envelope(spark, tables_dir).collect():
        src = resp[r.response_id]
        body = json.loads(src.value)
        assert json.loads(r.envelope) == {
            "meta": {"last_updated_at": src.date_header}, "data": body.get("data", {})
        }
    for r in responses.bundle_responses_by_date(spark, tables_dir).collect():
        bundle = json.loads(r.bundle)
        assert r.n_dates == len(bundle)
        for day, value in bundle.items():
            cands = [x for x in resp.values() if x.feed == "historical" and x.range_id == r.range_id
                     and x.request_date.isoformat() == day]
            best = max(cands, key=lambda x: (x.captured_at, x.response_id))
            assert value == json.loads(best.value)


def test_export_round_trip(spark, tables_dir, workdir):
    from fxlake.operators.history import history_rate_rows
    from fxlake.plans.responses import export_history_payloads

    out = export_history_payloads(spark, tables_dir)
    payloads = out.select(
        F.monotonically_increasing_id().alias("payload_id"), F.lit(1).cast("bigint").alias("range_id"),
        F.current_timestamp().alias("landed_at"), F.col("payload").alias("value"),
        F.col("base_currency").alias("src_base"),
    )
    loaded = history_rate_rows(classify_history(payloads), keep=["src_base"])
    back = loaded.select(F.col("src_base").alias("b"), "currency_date", "foreign_currency", "exchange_rate")
    want = analytics.dedupe_rates_latest(spark, tables_dir).select(
        F.col("base_currency").alias("b"), "currency_date", "foreign_currency",
        F.expr("CAST(replace(format_number(exchange_rate, 6), ',', '') AS DOUBLE)").alias("exchange_rate"),
    )
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    n = {r.base_currency: r.n_rates for r in out.collect()}
    assert sum(n.values()) == want.count()


def test_history_range_mismatch_against_python(spark, tables_dir):
    ranges = pd.read_parquet(f"{tables_dir}/backfill_ranges.parquet").drop_duplicates(
        ["range_id", "base_currency", "start_date", "end_date"])
    requested = defaultdict(set)
    for r in ranges.itertuples():
        if not pd.isna(r.end_date) and r.start_date <= r.end_date:
            requested[r.range_id] |= set(pd.date_range(r.start_date, r.end_date).date)
    want = {}
    for r in pd.read_parquet(f"{tables_dir}/history_payloads.parquet").itertuples():
        form, status, _, _ = py_history(r.value)
        if status not in ("loaded", "empty"):
            continue
        obj = json.loads(py_scrub(r.value))
        docs = [obj] if form == "payload" else [json.loads(t) for t in obj.values()]
        got_days = {_key_date(k) for d in docs for k, codes in d["data"].items() if codes}
        req = requested.get(r.range_id, set())
        want[r.payload_id] = (r.range_id, len(req), len(got_days), len(got_days - req), len(req - got_days))
    got = {r.payload_id: tuple(r)[1:] for r in payload_checks.history_range_mismatch(spark, tables_dir).collect()}
    assert got == want


def test_quarantine_summary_counts(spark, tables_dir):
    got = {(r.source, r.reason, r.landed_month): r.n_rejected
           for r in payload_checks.quarantine_summary(spark, tables_dir).collect()}
    env = pd.read_parquet(f"{tables_dir}/rate_envelopes.parquet")
    n_env = sum(py_envelope(v)[0] == "rejected" for v in env.value)
    hist = pd.read_parquet(f"{tables_dir}/history_payloads.parquet")
    n_hist = sum(py_history(v)[1] == "rejected" for v in hist.value)
    assert sum(n for (src, _, _), n in got.items() if src == "rate_envelopes") == n_env
    assert sum(n for (src, _, _), n in got.items() if src == "history_payloads") == n_hist


ATTRS = ["symbol", "name", "symbol_native", "decimal_digits", "rounding", "code", "name_plural"]


def py_names_doc(value):
    """The entries of an accepted currency-detail document, or None."""
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("data"), dict):
        return None
    entries = obj["data"]
    if not all(isinstance(e, dict) and all(a in e for a in ATTRS) for e in entries.values()):
        return None
    return {k: tuple(e[a] for a in ATTRS) for k, e in entries.items()}


def test_currency_detail_changes_against_python(spark, tables_dir):
    docs = pd.read_parquet(f"{tables_dir}/name_payloads.parquet").sort_values(["landed_at", "payload_id"])
    want, prev = set(), None
    for r in docs.itertuples():
        cur = py_names_doc(r.value)
        if cur is None:
            continue
        if prev is not None:
            for k in cur.keys() - prev.keys():
                want.add((r.payload_id, k, "added"))
            for k in prev.keys() - cur.keys():
                want.add((r.payload_id, k, "removed"))
            for k in cur.keys() & prev.keys():
                if cur[k] != prev[k]:
                    want.add((r.payload_id, k, "changed"))
        prev = cur
    got = {(r.payload_id, r.currency_code, r.change)
           for r in payload_checks.currency_detail_changes(spark, tables_dir).collect()}
    assert got == want


def test_validate_name_payloads_against_python(spark, tables_dir):
    got = {r.payload_id: (r.status, r.n_entries)
           for r in payload_checks.validate_name_payloads(spark, tables_dir).collect()}
    for r in pd.read_parquet(f"{tables_dir}/name_payloads.parquet").itertuples():
        try:
            obj = json.loads(r.value)
        except ValueError:
            obj = None
        data = obj.get("data") if isinstance(obj, dict) else None
        n = len(data) if isinstance(data, dict) else 0
        status = "accepted" if py_names_doc(r.value) is not None else "rejected"
        assert got[r.payload_id] == (status, n), r.payload_id


def test_scd2_against_python(spark, tables_dir):
    docs = pd.read_parquet(f"{tables_dir}/name_payloads.parquet").sort_values(["landed_at", "payload_id"])
    open_versions, closed = {}, []
    for r in docs.itertuples():
        entries = py_names_doc(r.value)
        if entries is None:
            continue
        t = r.landed_at.to_pydatetime().replace(tzinfo=None)
        for code in list(open_versions):
            if code not in entries or entries[code] != open_versions[code][0]:
                attrs, start = open_versions.pop(code)
                closed.append((code, attrs, start, t))
        for code, attrs in entries.items():
            if code not in open_versions:
                open_versions[code] = (attrs, t)
    want = {(c, a, s, e) for c, a, s, e in closed}
    want |= {(c, a, s, None) for c, (a, s) in open_versions.items()}
    got = set()
    for r in payload_checks.scd2_currency_details(spark, tables_dir).collect():
        attrs = tuple(getattr(r, a) for a in ATTRS)
        vf = r.valid_from.replace(tzinfo=None)
        vt = r.valid_to.replace(tzinfo=None) if r.valid_to is not None else None
        assert r.is_current == (vt is None)
        got.add((r.currency_code, attrs, vf, vt))
    assert got == want


def test_rates_per_header_date_against_python(spark, tables_dir):
    per_day = defaultdict(list)
    for r in pd.read_parquet(f"{tables_dir}/rate_envelopes.parquet").itertuples():
        status, _ = py_envelope(r.value)
        if status != "loaded":
            continue
        obj = json.loads(r.value)
        per_day[py_header(obj["meta"]["last_updated_at"])].append(set(obj["data"]))
    want = {d: (len(envs), len(set().union(*envs)), min(map(len, envs)), max(map(len, envs)))
            for d, envs in per_day.items()}
    got = {r.currency_date: tuple(r)[1:] for r in payload_checks.rates_per_header_date(spark, tables_dir).collect()}
    assert got == want


def test_replay_equals_load_of_last_daily_copies(spark, tables_dir):
    from fxlake.plans import loads

    replay = loads.run_replay_archive(spark, tables_dir).drop("fetch_timestamp", "ingest_date")
    env = spark.read.parquet(f"{tables_dir}/rate_envelopes.parquet")
    day = F.to_date("landed_at")
    last = env.groupBy(day.alias("d")).agg(F.max(F.struct("landed_at", "envelope_id", "value")).alias("b")).select(
        F.col("b.envelope_id").alias("envelope_id"), F.lit("x").alias("object_name"),
        F.col("b.landed_at").alias("landed_at"), F.col("b.value").alias("value"),
    )
    want = envelope_rate_rows(classify_envelopes(last)).drop("fetch_timestamp", "ingest_date")
    assert replay.exceptAll(want).count() == 0 and want.exceptAll(replay).count() == 0


def test_backfill_history_against_python(spark, tables_dir):
    from fxlake.plans import loads

    ranges = pd.read_parquet(f"{tables_dir}/backfill_ranges.parquet").drop_duplicates(
        ["range_id", "base_currency", "start_date", "end_date"])
    requested = set()
    for r in ranges.itertuples():
        if not pd.isna(r.end_date) and r.start_date <= r.end_date:
            requested |= {(r.range_id, d) for d in pd.date_range(r.start_date, r.end_date).date}
    best = {}
    for r in pd.read_parquet(f"{tables_dir}/rate_responses.parquet").itertuples():
        if r.feed != "historical" or r.status_code != 200 or (r.range_id, r.request_date) not in requested:
            continue
        try:
            body = json.loads(r.value)
        except ValueError:
            continue
        data = body.get("data") if isinstance(body, dict) else None
        if not isinstance(data, dict):
            continue
        days = [v for k, v in data.items() if _key_date(k) == r.request_date]
        if not days or not all(isinstance(v, dict) for v in days) or not all(is_number(x) for x in days[-1].values()):
            continue
        key = (r.range_id, r.request_date)
        if key not in best or (r.captured_at, r.response_id) > best[key][0]:
            best[key] = ((r.captured_at, r.response_id), days[-1])
    want = set()
    for (rid, d), ((_, resp_id), rates) in best.items():
        for code, rate in rates.items():
            want.add((rid, resp_id, f"{code}/{d.isoformat()}", d, "INR", code, round(rate, 6)))
    got = {tuple(r) for r in loads.run_backfill_history(spark, tables_dir).collect()}
    assert got == want


def test_reconcile_against_python(spark, tables_dir):
    env_side = {}
    for r in pd.read_parquet(f"{tables_dir}/rate_envelopes.parquet").itertuples():
        if py_envelope(r.value)[0] != "loaded":
            continue
        obj = json.loads(r.value)
        d = py_header(obj["meta"]["last_updated_at"])
        for code, rate in obj["data"].items():
            key = (code, d)
            if key not in env_side or (r.landed_at, r.envelope_id) > env_side[key][0]:
                env_side[key] = ((r.landed_at, r.envelope_id), round(rate, 6))
    fx = pd.read_parquet(f"{tables_dir}/fx_rates.parquet")
    fx = fx[(fx.base_currency == "INR") & fx.currency_date.notna() & fx.exchange_rate.notna()]
    fx = fx.sort_values(["fetch_timestamp", "ingest_date", "exchange_rate"]).groupby(
        ["foreign_currency", "currency_date"]).tail(1)
    table_side = {(r.foreign_currency, r.currency_date): r.exchange_rate for r in fx.itertuples()}
    want = {}
    for key in env_side.keys() | table_side.keys():
        e = env_side[key][1] if key in env_side else None
        t = table_side.get(key)
        status = ("table_only" if e is None else "envelope_only" if t is None
                  else "both_equal" if e == t else "both_differ")
        want[key] = (status, e, t)
    got = {(r.foreign_currency, r.currency_date): (r.status, r.envelope_rate, r.table_rate)
           for r in payload_checks.reconcile_daily_with_table(spark, tables_dir).collect()}
    assert got == want


def test_landed_payloads_content(spark, tables_dir):
    from fxlake.plans import loads

    resp = pd.read_parquet(f"{tables_dir}/rate_responses.parquet")
    got = {r.feed: r for r in loads.run_land_latest_payloads(spark, tables_dir).collect()}
    for feed in ("currencies", "latest"):
        rows = resp[resp.feed == feed]
        if rows.empty:
            assert feed not in got
            continue
        best = max(rows.itertuples(), key=lambda r: (r.captured_at, r.response_id))
        assert got[feed].response_id == best.response_id
        if feed == "currencies":
            assert got[feed].value == best.value
        else:
            try:
                body = json.loads(best.value)
            except ValueError:
                body = {}
            data = body.get("data", {}) if isinstance(body, dict) else {}
            assert json.loads(got[feed].value) == {
                "meta": {"last_updated_at": best.date_header}, "data": data
            }
