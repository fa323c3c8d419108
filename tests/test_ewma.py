"""The moving average against the plain recursion, over series longer than a block."""

import datetime as dt
import math

import pytest

from fxlake.operators.series import ewma_rates


@pytest.mark.parametrize("alpha", [0.1, 0.9, 0.9999, 1.0])
def test_long_series(spark, alpha):
    start = dt.date(2000, 1, 1)
    rates = [1 + (i * 7919 % 1000) / 10 for i in range(5000)]
    rows = [("INR", "USD", start + dt.timedelta(i), r) for i, r in enumerate(rates)]
    obs = spark.createDataFrame(
        rows, "base_currency string, foreign_currency string, currency_date date, exchange_rate double")
    got = [r.ewma for r in ewma_rates(obs, alpha).orderBy("currency_date").collect()]
    want = rates[0]
    for value, rate in zip(got, rates, strict=True):
        want = alpha * rate + (1 - alpha) * want if rate is not rates[0] else rate
        assert math.isclose(value, want, rel_tol=1e-11)
