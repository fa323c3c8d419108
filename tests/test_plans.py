"""Physical plans: pruning, pushdown, broadcast joins, no Python in the JVM-only paths."""

import datetime as dt
from fxlake.operators import series
from fxlake.plans import analytics
from fxlake.sinks.tables import append_table, create_table, new_name


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_observations_prune_uuid_and_share_partitioning(spark, sf001):
    p = plan(analytics.daily_rate_changes(spark, sf001))
    scan = [line for line in p.split("\n") if "FileScan parquet" in line][0]
    assert "uuid" not in scan.split("ReadSchema:")[1]
    # one shuffle for the reduction, one for the series windows
    assert p.count("Exchange hashpartitioning") == 2


def test_analytics_stay_in_the_jvm(spark, sf001):
    for fn in (analytics.top_movers_daily, analytics.rebase_rates_usd, analytics.monthly_ohlc,
               analytics.rate_calendar_gaps, analytics.cross_rates_majors):
        p = plan(fn(spark, sf001))
        assert "EvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_volatility_sorts_each_series_once(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 31),
            dt.date(2024, 2, 1)]
    obs = spark.createDataFrame(
        [("INR", "USD", day, 1.0 + k) for k, day in enumerate(days)],
        "base_currency string, foreign_currency string, currency_date date, exchange_rate double",
    )
    df = series.rolling_volatility(obs, 30)
    p = plan(df)
    assert p.count("Window [") == 2 and p.count("Sort [") == 1
    # 2 January is the thirtieth day up to the 31st, and out of reach a day later
    assert [r.n_returns for r in df.orderBy("currency_date").collect()] == [0, 1, 2, 3, 3]
