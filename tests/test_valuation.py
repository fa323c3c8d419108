"""Values of currencies and invoices against plain versions; all rates and invoices are made up."""

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from fxlake.operators import currency_values, exposure

OBS = "base_currency string, foreign_currency string, currency_date date, exchange_rate double"
DAY = dt.date(2024, 1, 1)


def test_values_fit_the_quotes_of_a_date_best(spark):
    """Bases that are quoted themselves, bases that only quote, currencies without a link to the anchor, and one's own rate."""
    rng = random.Random(3)
    worth = {c: math.exp(rng.uniform(-3, 3)) for c in ["INR", "USD", "EUR", "GBP", "AAA", "BBB", "CCC", "XXX", "YYY"]}
    pairs = [("INR", "USD"), ("INR", "EUR"), ("USD", "INR"), ("AAA", "USD"), ("AAA", "GBP"), ("BBB", "GBP"), ("BBB", "EUR"),
             ("BBB", "INR"), ("CCC", "GBP"), ("XXX", "YYY"), ("USD", "USD")]
    rows = [(b, f, DAY, worth[b] / worth[f] * math.exp(rng.gauss(0, 0.1))) for b, f in pairs]
    other = dt.date(2024, 1, 2)
    rows += [("INR", "USD", other, 0.012), ("XXX", "YYY", dt.date(2024, 1, 3), 2.0)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in currency_values.consistent_values(spark.createDataFrame(rows, OBS)).collect()}

    linked = ["INR", "USD", "EUR", "GBP", "AAA", "BBB", "CCC"]
    used = [r for r in rows if r[2] == DAY and r[0] != r[1] and r[0] in linked]
    system = np.zeros((len(used), len(linked)))
    for i, (b, f, _, _) in enumerate(used):
        system[i, linked.index(b)], system[i, linked.index(f)] = 1, -1
    solved = np.linalg.lstsq(system[:, 1:], np.log([r[3] for r in used]), rcond=None)[0]
    want = {(DAY, c): (v, sum(c in r[:2] for r in used)) for c, v in zip(linked, np.exp([0, *solved]), strict=True)}
    want |= {(other, "INR"): (1.0, 1), (other, "USD"): (1 / 0.012, 1)}
    assert got.keys() == want.keys()
    for key, (value, quotes) in want.items():
        assert math.isclose(got[key][0], value, rel_tol=1e-9) and got[key][1] == quotes


def test_prices_can_be_paid(spark):
    parts = [(1, 994.7), (2, 0.01), (3, None), (4, 0.0), (5, 10.125)]
    money = {"CHF": (2, 5), "USD": (2, 0), "JPY": (0, None), "KWD": (3, 0), "ODD": (None, 0), "INR": (2, 0), "OLD": (2, 0)}
    rates = {"CHF": 0.01, "USD": 1.0, "JPY": 1.7212345678, "KWD": 0.0037, "ODD": 2.0}
    listed = spark.createDataFrame([(c, *m) for c, m in money.items()], "currency_code string, decimal_digits long, rounding long")
    obs = [("INR", c, DAY, r) for c, r in rates.items()] + [("INR", "USD", dt.date(2023, 1, 1), 7.0), ("INR", "INR", DAY, 3.0), ("USD", "OLD", DAY, 1.0)]
    newest = currency_values.latest_rates(spark.createDataFrame(obs, OBS))
    got = currency_values.price_list(spark.createDataFrame(parts, "p_partkey long, p_retailprice double"), listed, newest).collect()
    want = set()
    for part, price in parts:
        for code, rate in ({**rates, "INR": 1.0}.items() if price else ()):
            digits, rounding = money[code]
            paid = None
            if digits is not None:
                step = Decimal(10) ** -digits * (rounding or 1)
                steps = (Decimal(str(price)) * Decimal(str(rate)) / step).quantize(Decimal(1), ROUND_HALF_UP)
                paid = float(max(steps, Decimal(1)) * step)
            want.add((part, code, None if code == "INR" else DAY, rate, paid))
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_many_prices_are_exact_and_shared_among_tasks(spark):
    """Random prices, many of them ties, from a single partition of parts."""
    rng = random.Random(8)
    parts = [(i, rng.choice([rng.randrange(1, 10**6) / 100, rng.randrange(1, 10**5) * 0.5, rng.randrange(1, 10**9) * 10.0])) for i in range(400)]
    money = {"AAA": (2, 5, 0.05), "BBB": (0, 0, 0.5), "CCC": (3, 0, 0.0005), "DDD": (2, 0, 1.23456789012), "EEE": (0, 50, 25.0)}
    listed = spark.createDataFrame([(c, *m[:2]) for c, m in money.items()], "currency_code string, decimal_digits long, rounding long")
    rates = currency_values.latest_rates(spark.createDataFrame([("INR", c, DAY, m[2]) for c, m in money.items()], OBS))
    table = spark.createDataFrame(parts, "p_partkey long, p_retailprice double").coalesce(1)
    priced = currency_values.price_list(table, listed, rates)
    want = {}
    for part, price in parts:
        for code, (digits, rounding, rate) in money.items():
            step = Decimal(10) ** -digits * (rounding or 1)
            steps = (Decimal(str(price)) * Decimal(str(rate)) / step).quantize(Decimal(1), ROUND_HALF_UP)
            want[part, code] = float(max(steps, Decimal(1)) * step)
    assert {(r.p_partkey, r.currency_code): r.price for r in priced.collect()} == want
    assert priced.rdd.getNumPartitions() > 1


def test_open_invoices_month_by_month(spark):
    """Random invoices, with missing fields and currencies without rates, against loops over days and months."""
    rng = random.Random(5)
    start = dt.date(2022, 1, 1)
    rates = {(c, start + dt.timedelta(d)): rng.uniform(0.5, 2) for c in ("USD", "EUR") for d in range(0, 700, rng.randint(3, 9))}
    obs = spark.createDataFrame([("INR", c, d, r) for (c, d), r in rates.items()] + [("USD", "EUR", start, 9.0)], OBS)
    day = lambda low, high: start + dt.timedelta(rng.randint(low, high))
    rows = [(i, rng.choice(["USD", "EUR", "EUR", "ZZZ", None]), rng.choice([day(-50, 800), day(0, 500), None]), rng.choice([None, 5.0, 7.25]),
             rng.choice([None, day(100, 900), day(100, 900)])) for i in range(200)]
    invoices = spark.createDataFrame(rows, "id long, currency string, invoice_date date, amount double, settled_on date")
    by_day = exposure.rates_by_day(obs).cache()

    def rate(currency, on):
        known = [d for c, d in rates if c == currency and on and d <= on]
        return (max(known), rates[currency, max(known)]) if known else (None, None)

    converted = {r["id"]: (r["rate_date"], r["exchange_rate"], r["amount_inr"]) for r in exposure.convert_invoices(invoices, by_day).collect()}
    assert converted == {i: (*rate(c, d), a / rate(c, d)[1] if a and rate(c, d)[1] else None) for i, c, d, a, _ in rows}

    ends = [dt.date(y + m // 12, m % 12 + 1, 1) - dt.timedelta(1) for y in range(2021, 2026) for m in range(1, 13)]
    want, exposed = {}, {}
    for end in ends:
        for code in ("USD", "EUR"):
            held = [(a, converted[i][2]) for i, c, d, a, s in rows if c == code and converted[i][2] and s and d <= end < s]
            if held:
                amount, booked = map(sum, zip(*held, strict=True))
                want[end, code] = (len(held), booked, amount / rate(code, end)[1])
                exposed.setdefault(end, {})[code] = amount / rate(code, end)[1]
    got = {(r[0], r[1]): r[2:] for r in exposure.revalue_open_invoices(invoices, by_day).collect()}
    assert got.keys() == want.keys()
    for key, (n, booked, revalued) in want.items():
        assert got[key][0] == n and np.allclose(got[key][1:], (booked, revalued, revalued - booked), atol=0.006)

    risks = {}
    for end, values in exposed.items():
        days = [end - dt.timedelta(d) for d in range(60)]
        if all(rate(c, d - dt.timedelta(10))[1] for c in values for d in days):
            losses = sorted((sum(v * (1 - rate(c, d - dt.timedelta(10))[1] / rate(c, d)[1]) for c, v in values.items()) for d in days), reverse=True)
            risks[end] = (sum(values.values()), losses[4], sum(losses[:5]) / 5)
    found = {r[0]: r[1:] for r in exposure.value_at_risk(invoices, by_day, scenarios=60).collect()}
    assert found.keys() == risks.keys() != set()
    assert all(np.allclose(found[end], risks[end]) for end in risks)
