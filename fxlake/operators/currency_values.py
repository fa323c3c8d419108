"""What currencies are worth: against a basket, by all quotes of a date together, and as prices to be paid."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.crossrates import CROSS_MAJORS
from fxlake.operators.envelopes import DEFAULT_BASE


def strength_index(obs: DataFrame, basket=CROSS_MAJORS) -> DataFrame:
    """Per base currency and date: the geometric mean of its rates in the basket, 100 on its first day.

    A rate that is not observed on a date is the one before it. A base starts on the
    first day on which the whole basket has rates; dates on which no basket currency is
    observed give no row. ``n_observed`` counts the basket currencies observed on the date.
    """
    logs = [F.max(F.when(F.col("foreign_currency") == code, F.ln("exchange_rate"))).alias(f"_{code}") for code in basket]
    dates = obs.where(F.col("foreign_currency").isin(*basket)).groupBy("base_currency", "currency_date").agg(
        *logs, F.count("*").alias("n_observed"))
    so_far = Window.partitionBy("base_currency").orderBy("currency_date")
    known = [F.last(f"_{code}", ignorenulls=True).over(so_far) for code in basket]
    levels = dates.withColumn("level", reduce(add, known) / len(basket))
    start = F.first("level", ignorenulls=True).over(so_far)
    return levels.withColumn("start", start).where("level IS NOT NULL").select(
        "base_currency", "currency_date", (100 * F.exp(F.col("level") - F.col("start"))).alias("index_value"), "n_observed")


def linked_to(anchor: int, bases: np.ndarray, quoted: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` currencies quotes connect with the anchor, in either direction."""
    reached = np.arange(size) == anchor
    while True:
        near = reached[bases] | reached[quoted]
        before = np.count_nonzero(reached)
        reached[bases[near]] = reached[quoted[near]] = True
        if np.count_nonzero(reached) == before:
            return reached


def fit_values(bases: np.ndarray, quoted: np.ndarray, logs: np.ndarray, size: int) -> np.ndarray:
    """Log values x of connected currencies for which the squares of ``logs - (x[bases] - x[quoted])`` sum to least.

    A currency that only quotes others is worth the mean of what its quotes say. It is
    put in terms of these others, so the system to solve has only currencies that are quoted.
    """
    core = np.unique(quoted)
    place = np.full(size, -1)
    place[core] = np.arange(len(core))
    system, right = np.zeros((len(core), len(core))), np.zeros(len(core))
    inner = place[bases] >= 0
    b, q, y = place[bases[inner]], place[quoted[inner]], logs[inner]
    for row, column, sign in ((b, b, 1), (q, q, 1), (b, q, -1), (q, b, -1)):
        np.add.at(system, (row, column), sign)
    np.add.at(right, b, y)
    np.add.at(right, q, -y)

    outer, row = np.unique(bases[~inner], return_inverse=True)
    has, said = np.zeros((len(outer), len(core))), np.zeros((len(outer), len(core)))
    has[row, place[quoted[~inner]]] = 1
    said[row, place[quoted[~inner]]] = logs[~inner]
    quotes = has.sum(1, keepdims=True)
    system += np.diag(has.sum(0)) - has.T @ (has / quotes)
    right -= (said - has * said.sum(1, keepdims=True) / quotes).sum(0)

    values = np.zeros(size)
    # Only differences count; the added constant picks the solution that sums to zero.
    values[core] = np.linalg.solve(system + 1 / len(core), right)
    values[outer] = (said + has * values[core]).sum(1) / quotes[:, 0]
    return values


def consistent_values(obs: DataFrame, anchor: str = DEFAULT_BASE) -> DataFrame:
    """Per date and currency linked with the anchor: ``value_inr``, the value that fits all quotes best, and ``n_quotes``.

    Any two currencies convert by these values without contradiction. Squared errors of
    log rates are least. Dates without a quote of or by the anchor give no rows, and a
    currency quoted by itself does not count. A date is solved in one task: it has at most
    one observation per pair of currency codes.
    """

    def solve(date: pd.DataFrame) -> pd.DataFrame:
        both = np.concatenate([date["base_currency"], date["foreign_currency"]])
        codes, at = np.unique(both.astype(str), return_inverse=True)
        found = np.flatnonzero(codes == anchor)
        if not len(found):
            return pd.DataFrame(columns=["currency_date", "currency", "value_inr", "n_quotes"], dtype=object)
        bases, quoted = at[:len(date)], at[len(date):]
        linked = linked_to(found[0], bases, quoted, len(codes))
        near = linked[bases]
        values = fit_values(bases[near], quoted[near], np.log(date["exchange_rate"].to_numpy()[near]), len(codes))
        return pd.DataFrame({
            "currency_date": date["currency_date"].iloc[0], "currency": codes[linked],
            "value_inr": np.exp(values - values[found[0]])[linked], "n_quotes": np.bincount(at, minlength=len(codes))[linked]})

    pairs = obs.where(F.col("base_currency") != F.col("foreign_currency"))
    return pairs.groupBy("currency_date").applyInPandas(
        solve, "currency_date date, currency string, value_inr double, n_quotes bigint")


def latest_rates(obs: DataFrame, base_currency: str = DEFAULT_BASE) -> DataFrame:
    """The newest rate of every currency against the base, which itself has rate 1 and no date."""
    newest = obs.where((F.col("base_currency") == base_currency) & (F.col("foreign_currency") != base_currency)).groupBy(
        F.col("foreign_currency").alias("currency_code")).agg(F.max(F.struct("currency_date", "exchange_rate")).alias("b"))
    own = obs.sparkSession.range(1).select(
        F.lit(base_currency).alias("currency_code"), F.lit(None).cast("date").alias("rate_date"), F.lit(1.0).alias("exchange_rate"))
    return newest.select("currency_code", F.col("b.currency_date").alias("rate_date"), "b.exchange_rate").union(own)


def price_list(parts: DataFrame, currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Every part's price in every currency that has a rate, rounded to an amount that can be paid.

    ``parts`` has ``p_partkey`` and ``p_retailprice`` in the base currency, ``currencies``
    the rows of the currency dimension. Amounts are multiples of the currency's smallest
    step (``decimal_digits``, and ``rounding`` units of the last digit), ties go up, and no
    price is below one step. Products are exact for rates of up to 12 decimals and prices of
    up to 6. Parts without a positive price are left out; without ``decimal_digits`` the price
    is null. The list pairs parts with currencies by design, and grows with the parts: there
    are no more currencies than codes.
    """
    unit = F.pow(F.lit(10.0), -F.col("decimal_digits")).cast("decimal(18,9)")
    multiple = F.when(F.col("rounding") > 0, F.col("rounding")).otherwise(1)
    step = (unit * multiple.cast("decimal(9,0)")).cast("decimal(18,9)")
    rate = F.col("exchange_rate").cast("decimal(20,12)")
    quoted = currencies.join(rates, "currency_code").select(
        "currency_code", "rate_date", "exchange_rate", step.alias("step"), rate.alias("exact_rate"),
        rate.cast("double").alias("near_rate"), step.cast("double").alias("near_step"),
        multiple.cast("double").alias("multiple"), F.pow(F.lit(10.0), "decimal_digits").alias("units"),
        F.col("decimal_digits").between(0, 9).alias("whole_units"))
    amount = F.col("p_retailprice").cast("decimal(16,6)")
    # A small table of parts is often one file; its pairs are many, so all tasks share them.
    spread = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    priced = parts.where("p_retailprice > 0").select(
        "p_partkey", amount.alias("exact_amount"), amount.cast("double").alias("near_amount")
    ).repartition(spread).crossJoin(F.broadcast(quoted))

    exact = F.col("exact_amount") * F.col("exact_rate")
    over = exact % F.col("step")
    rounded = exact - over + F.when(2 * over >= F.col("step"), F.col("step")).otherwise(0)
    by_decimals = F.greatest(rounded.cast("double"), F.col("near_step"))
    # Doubles find the same number of steps, except next to a tie or for very large amounts.
    steps = F.col("near_amount") * F.col("near_rate") / F.col("near_step")
    count = F.greatest(F.floor(steps + 0.5).cast("double"), F.lit(1.0))
    clear = F.col("whole_units") & (steps * F.col("multiple") < 1e15) & (
        F.abs(steps - F.floor(steps) - 0.5) > (steps + 1) * 1e-14)
    price = F.when(clear, count * F.col("multiple") / F.col("units")).when(F.col("step").isNotNull(), by_decimals)
    return priced.select("p_partkey", "currency_code", "rate_date", "exchange_rate", price.alias("price"))
