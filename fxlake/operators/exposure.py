"""Invoices in foreign currencies: their value in the base currency, month-end revaluation, and risk.

An invoice has ``currency``, ``invoice_date``, ``amount`` and, where it is known,
``settled_on``. Rates are the observations of one base currency, in foreign units per
base unit. The rate of a day is the latest one dated on or before it. Rates are spread
over the calendar first, so that invoices find theirs by an equal date: the spread table
has a row per currency and day, however many invoices there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.envelopes import DEFAULT_BASE


def rates_by_day(obs: DataFrame, base_currency: str = DEFAULT_BASE) -> DataFrame:
    """Per currency and day from its first rate to its last: ``currency``, ``day``, ``rate_date``, ``exchange_rate``, ``last_day``."""
    series = Window.partitionBy("foreign_currency")
    following = F.lead("currency_date").over(series.orderBy("currency_date"))
    until = F.coalesce(F.date_sub(following, 1), F.col("currency_date"))
    return obs.where(F.col("base_currency") == base_currency).select(
        F.col("foreign_currency").alias("currency"), F.col("currency_date").alias("rate_date"), "exchange_rate",
        until.alias("until"), F.max("currency_date").over(series).alias("last_day"),
    ).select("currency", F.explode(F.sequence("rate_date", "until")).alias("day"), "rate_date", "exchange_rate", "last_day")


def with_last_rate(rows: DataFrame, day: str, by_day: DataFrame) -> DataFrame:
    """Add ``rate_date`` and ``exchange_rate``, the rate of the row's ``currency`` on ``day``; null where there is none.

    Days after a currency's last rate take that one.
    """
    last = by_day.where(F.col("day") == F.col("last_day")).select("currency", "last_day")
    found = F.when(F.col(day).isNotNull(), F.least(day, "last_day"))
    return rows.join(last, "currency", "left").withColumn("_day", found).drop("last_day").join(
        by_day.select("currency", F.col("day").alias("_day"), "rate_date", "exchange_rate"), ["currency", "_day"], "left"
    ).drop("_day")


def convert_invoices(invoices: DataFrame, by_day: DataFrame) -> DataFrame:
    """Add ``rate_date``, ``exchange_rate`` and ``amount_inr``, the amount at the rate of the invoice date.

    Every invoice stays; what depends on a missing currency, date, amount or rate is null.
    """
    return with_last_rate(invoices, "invoice_date", by_day).withColumn("amount_inr", F.col("amount") / F.col("exchange_rate"))


def open_amounts(invoices: DataFrame, by_day: DataFrame) -> DataFrame:
    """Per month end and currency with open invoices: ``n_open``, their ``amount``, and ``booked_inr``.

    An invoice is open at a month end from its date on until the day before it is
    settled. Invoices without a value or settlement never count. They are summed by the
    months in which they begin and end before they are spread over the months between,
    so the spread grows with the calendar and not with the invoices.
    """
    first, end = F.trunc("invoice_date", "month"), F.trunc("settled_on", "month")
    spans = convert_invoices(invoices, by_day).where(F.col("amount_inr").isNotNull() & (first < end)).groupBy(
        "currency", first.alias("first"), end.alias("end")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"), F.sum("amount_inr").alias("booked"))
    months = F.explode(F.expr("sequence(first, add_months(end, -1), interval 1 month)"))
    return spans.select("currency", months.alias("month"), "n", "amount", "booked").groupBy(
        F.last_day("month").alias("month_end"), "currency").agg(
        F.sum("n").alias("n_open"), F.sum("amount").alias("amount"), F.sum("booked").alias("booked_inr"))


def revalue_open_invoices(invoices: DataFrame, by_day: DataFrame) -> DataFrame:
    """Per month end and currency: open invoices as booked, at the month-end rate, and the gain not yet realised."""
    valued = with_last_rate(open_amounts(invoices, by_day), "month_end", by_day)
    revalued = F.col("amount") / F.col("exchange_rate")
    return valued.select(
        "month_end", "currency", "n_open", "booked_inr", revalued.alias("revalued_inr"),
        F.round(revalued - F.col("booked_inr"), 2).alias("unrealised_gain_inr"))


def value_at_risk(
    invoices: DataFrame, by_day: DataFrame, scenarios: int = 500, horizon: int = 10, tail: int = 5
) -> DataFrame:
    """Per month end with open invoices: ``exposure_inr``, ``var_inr`` and ``shortfall_inr``.

    Each of the ``scenarios`` days up to the month end stands for a loss: what today's
    exposure would have lost by the moves of the ``horizon`` days before it. The value at
    risk is the ``tail``-th largest loss, the shortfall the mean of those up to it.
    Month ends with a currency that has no rate for some scenario are left out.
    """
    exposed = with_last_rate(open_amounts(invoices, by_day), "month_end", by_day).select(
        "month_end", "currency", (F.col("amount") / F.col("exchange_rate")).alias("value"))
    days = exposed.withColumn("scenario", F.explode(F.sequence(F.date_sub("month_end", scenarios - 1), "month_end"))).withColumn(
        "before", F.date_sub("scenario", horizon))
    now = with_last_rate(days, "scenario", by_day).withColumnRenamed("exchange_rate", "now").drop("rate_date")
    moved = with_last_rate(now, "before", by_day)
    losses = moved.groupBy("month_end", "scenario").agg(
        F.sum("value").alias("exposure"),
        F.sum(F.col("value") * (1 - F.col("exchange_rate") / F.col("now"))).alias("loss"),
        F.bool_and(F.col("exchange_rate").isNotNull()).alias("known"))
    worst = F.slice(F.sort_array(F.collect_list("loss"), asc=False), 1, tail)
    return losses.groupBy("month_end").agg(
        F.max("exposure").alias("exposure_inr"), worst.alias("worst"), F.bool_and("known").alias("known")
    ).where("known").select(
        "month_end", "exposure_inr", F.element_at("worst", tail).alias("var_inr"),
        (F.aggregate("worst", F.lit(0.0), lambda total, loss: total + loss) / tail).alias("shortfall_inr"))
