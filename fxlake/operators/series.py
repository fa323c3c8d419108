"""Time-series analytics over observations.

All functions take observations (see :mod:`fxlake.operators.observations`):
``base_currency, foreign_currency, currency_date, exchange_rate`` with one row
per series and date.  Per-series work uses windows partitioned by the series;
a series holds at most one row per calendar day, so partitions stay bounded
however large the rate table grows (more bases and loads add series and
copies, not days).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.observations import SERIES


def by_date():
    """Window over a series in date order."""
    return Window.partitionBy(*SERIES).orderBy("currency_date")


def running():
    """Window over a series from its first observation to the current one."""
    return by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole_series():
    """Window over all observations of a series."""
    return Window.partitionBy(*SERIES)


def with_previous(obs: DataFrame) -> DataFrame:
    """Add ``prev_date`` and ``prev_rate``: the previous observation of the series, any gap."""
    return obs.withColumn("prev_date", F.lag("currency_date").over(by_date())).withColumn(
        "prev_rate", F.lag("exchange_rate").over(by_date())
    )


def daily_rate_changes(obs: DataFrame) -> DataFrame:
    """Change of each rate against the previous observed date of its series."""
    return (
        with_previous(obs)
        .where(F.col("prev_date").isNotNull())
        .select(
            *SERIES,
            "currency_date",
            "exchange_rate",
            "prev_date",
            "prev_rate",
            ((F.col("exchange_rate") - F.col("prev_rate")) / F.col("prev_rate") * 100).alias(
                "pct_change"
            ),
        )
    )


def rate_calendar_gaps(obs: DataFrame) -> DataFrame:
    """Stretches of days without an observation between two observations of a series."""
    nxt = F.lead("currency_date").over(by_date())
    return (
        obs.withColumn("next_date", nxt)
        .where(F.datediff("next_date", "currency_date") > 1)
        .select(
            *SERIES,
            F.date_add("currency_date", 1).alias("gap_start"),
            F.date_sub("next_date", 1).alias("gap_end"),
            (F.datediff("next_date", "currency_date") - 1).cast("int").alias("n_missing"),
        )
    )


def stale_rate_runs(obs: DataFrame, min_run: int = 5) -> DataFrame:
    """Maximal runs of consecutive observations with exactly the same rate, ``min_run`` or longer."""
    starts = F.when(
        F.lag("exchange_rate").over(by_date()).eqNullSafe(F.col("exchange_rate")), 0
    ).otherwise(1)
    runs = obs.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(running()))
    return (
        runs.groupBy(*SERIES, "_run")
        .agg(
            F.min("currency_date").alias("run_start"),
            F.max("currency_date").alias("run_end"),
            F.count(F.lit(1)).alias("n_obs"),
            F.first("exchange_rate").alias("exchange_rate"),
        )
        .where(F.col("n_obs") >= min_run)
        .drop("_run")
    )


def log_returns(obs: DataFrame) -> DataFrame:
    """Add ``log_return`` = ln(rate / previous observation's rate), null for the first."""
    return with_previous(obs).withColumn(
        "log_return", F.log(F.col("exchange_rate") / F.col("prev_rate"))
    )


def rate_outliers_zscore(obs: DataFrame, threshold: float = 4.0, min_returns: int = 10) -> DataFrame:
    """Returns whose z-score against the whole history of the series exceeds ``threshold``."""
    r = log_returns(obs)
    stats = (
        r.withColumn("_n", F.count("log_return").over(whole_series()))
        .withColumn("_mean", F.avg("log_return").over(whole_series()))
        .withColumn("_sd", F.stddev_samp("log_return").over(whole_series()))
    )
    z = (F.col("log_return") - F.col("_mean")) / F.col("_sd")
    return (
        stats.where(
            F.col("log_return").isNotNull() & (F.col("_n") >= min_returns) & (F.col("_sd") > 0)
        )
        .withColumn("z_score", z)
        .where(F.abs("z_score") > threshold)
        .select(*SERIES, "currency_date", "exchange_rate", "log_return", "z_score")
    )


def day_on_day_moves(obs: DataFrame) -> DataFrame:
    """``pct_change`` for observations whose series was also observed the day before."""
    return (
        with_previous(obs)
        .where(F.col("prev_date") == F.date_sub("currency_date", 1))
        .withColumn("pct_change", (F.col("exchange_rate") / F.col("prev_rate") - 1) * 100)
    )


def top_movers_daily(obs: DataFrame, k: int = 3) -> DataFrame:
    """Per base and date, the ``k`` currencies with the largest absolute day-on-day change."""
    moves = day_on_day_moves(obs)
    rank = F.row_number().over(
        Window.partitionBy("base_currency", "currency_date").orderBy(
            F.abs("pct_change").desc(), F.col("foreign_currency").asc()
        )
    )
    return (
        moves.withColumn("move_rank", rank.cast("int"))
        .where(F.col("move_rank") <= k)
        .select("base_currency", "currency_date", "move_rank", "foreign_currency", "pct_change")
    )


def rate_change_streaks(obs: DataFrame) -> DataFrame:
    """Longest run of consecutive rises and of falls per series, with the earliest end date."""
    prev = F.lag("exchange_rate").over(by_date())
    idx = F.row_number().over(by_date())
    df = (
        obs.withColumn("_prev", prev)
        .withColumn("_idx", idx)
        .withColumn("_rise", F.coalesce(F.col("exchange_rate") > F.col("_prev"), F.lit(False)))
        .withColumn("_fall", F.coalesce(F.col("exchange_rate") < F.col("_prev"), F.lit(False)))
    )
    # Length of the run ending at each row = index - index of the last row outside the run.
    last_not_rise = F.max(F.when(~F.col("_rise"), F.col("_idx"))).over(running())
    last_not_fall = F.max(F.when(~F.col("_fall"), F.col("_idx"))).over(running())
    df = df.withColumn("_rise_len", F.col("_idx") - last_not_rise).withColumn(
        "_fall_len", F.col("_idx") - last_not_fall
    )
    # Longest length first, then the earliest date reaching it.
    best_rise = F.min(
        F.when(F.col("_rise_len") > 0, F.struct((-F.col("_rise_len")).alias("l"), "currency_date"))
    )
    best_fall = F.min(
        F.when(F.col("_fall_len") > 0, F.struct((-F.col("_fall_len")).alias("l"), "currency_date"))
    )
    agg = df.groupBy(*SERIES).agg(best_rise.alias("r"), best_fall.alias("f"))
    return agg.select(
        *SERIES,
        F.coalesce(-F.col("r.l"), F.lit(0)).cast("int").alias("longest_rise"),
        F.col("r.currency_date").alias("rise_end"),
        F.coalesce(-F.col("f.l"), F.lit(0)).cast("int").alias("longest_fall"),
        F.col("f.currency_date").alias("fall_end"),
    )


def ewma_rates(obs: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average per series, observation by observation.

    ``ewma = alpha * rate + (1 - alpha) * previous ewma``, starting at the first
    rate.  A series is cut into blocks of equal length, short enough for the
    powers of ``1 - alpha`` to stay in range.  Within a block the recursion is a
    running sum; the value at the end of the blocks before is carried in.
    """
    if not 0 < alpha <= 1:
        raise ValueError(f"alpha must be above 0 and at most 1, not {alpha!r}")
    keep = 1.0 - alpha
    # keep ** -length stays below e ** 200.
    length = max(1, min(4096, int(-200 / math.log(keep)))) if keep else 1
    place = F.pmod("_n", F.lit(length))
    within = Window.partitionBy(*SERIES, "_block").orderBy("currency_date")
    before = by_date().rowsBetween(Window.unboundedPreceding, -1)
    weight = F.when(F.col("_n") == 0, 1.0).otherwise(alpha)
    ends = F.collect_list(F.when(F.col("_k") == length - 1, F.col("_local"))).over(before)
    carried = F.aggregate("_ends", F.lit(0.0), lambda c, e: c * (keep**length) + e)
    return (
        obs.select(*SERIES, "currency_date", "exchange_rate")
        .withColumn("_n", F.row_number().over(by_date()) - 1)
        .withColumn("_k", place)
        .withColumn("_block", F.col("_n") - F.col("_k"))
        .withColumn("_scaled", weight * F.col("exchange_rate") / F.pow(F.lit(keep), F.col("_k")))
        .withColumn("_local", F.sum("_scaled").over(within) * F.pow(F.lit(keep), F.col("_k")))
        .withColumn("_ends", ends)
        .select(
            *SERIES, "currency_date", "exchange_rate",
            (F.col("_local") + carried * F.pow(F.lit(keep), F.col("_k") + 1)).alias("ewma"),
        )
    )


def rolling_volatility(obs: DataFrame, days: int = 30) -> DataFrame:
    """Sample standard deviation of the log returns dated within the last ``days`` days.

    The frame of days is laid over the order in which the returns were derived, so a
    task sorts its series once and holds one copy of them.
    """
    by_day = (
        f"OVER (PARTITION BY {', '.join(SERIES)} ORDER BY currency_date"
        f" RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"
    )
    n = F.expr(f"count(log_return) {by_day}")
    sd = F.expr(f"stddev_samp(log_return) {by_day}")
    return log_returns(obs).select(
        *SERIES,
        "currency_date",
        n.alias("n_returns"),
        F.when(n >= 2, sd).alias(f"volatility_{days}d"),
    )


def forward_fill(obs: DataFrame) -> DataFrame:
    """Daily calendar per series from its first to its last observation, carrying the last rate."""
    nxt = F.lead("currency_date").over(by_date())
    days = F.sequence(
        F.col("currency_date"), F.coalesce(F.date_sub("_next", 1), F.col("currency_date"))
    )
    return obs.withColumn("_next", nxt).select(
        *SERIES,
        F.explode(days).alias("day"),
        "exchange_rate",
        F.col("currency_date").alias("source_date"),
    ).select(
        *SERIES,
        F.col("day").alias("currency_date"),
        "exchange_rate",
        "source_date",
        (F.col("day") != F.col("source_date")).alias("filled"),
    )


def percentile_bands(obs: DataFrame, quantiles=(0.1, 0.5, 0.9)) -> DataFrame:
    """Exact nearest-rank percentiles per series and calendar year."""
    keys = [*SERIES, F.year("currency_date").alias("year")]
    df = obs.select(*keys, "exchange_rate")
    w = Window.partitionBy(*SERIES, "year").orderBy("exchange_rate")
    df = df.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*SERIES, "year"))
    )
    aggs = [F.first("_n").alias("n_obs")]
    for q in quantiles:
        name = f"p{int(round(q * 100))}"
        target = F.ceil(F.col("_n") * F.lit(q))
        aggs.append(F.max(F.when(F.col("_pos") == target, F.col("exchange_rate"))).alias(name))
    return df.groupBy(*SERIES, "year").agg(*aggs).select(
        *SERIES, F.col("year").cast("int").alias("year"), F.col("n_obs").cast("bigint"),
        *[f"p{int(round(q * 100))}" for q in quantiles]
    )


def calendar_summary(obs: DataFrame, period: str) -> DataFrame:
    """Per series and calendar ``period`` ('year' or 'month'): first/last, range, mean, count.

    One aggregation; ``min_by``/``max_by`` pick the rates at the first and last dates.
    """
    if period == "year":
        key = F.year("currency_date").alias("year")
    elif period == "month":
        key = F.trunc("currency_date", "month").alias("month_start")
    else:
        raise ValueError(f"unknown period {period!r}")
    return obs.groupBy(*SERIES, key).agg(
        F.min("currency_date").alias("first_date"),
        F.max("currency_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.min("exchange_rate").alias("min_rate"),
        F.max("exchange_rate").alias("max_rate"),
        F.avg("exchange_rate").alias("avg_rate"),
        F.min_by("exchange_rate", "currency_date").alias("first_rate"),
        F.max_by("exchange_rate", "currency_date").alias("last_rate"),
    )


def yearly_rate_summary(obs: DataFrame) -> DataFrame:
    s = calendar_summary(obs, "year")
    return s.select(
        *SERIES,
        F.col("year").cast("int").alias("year"),
        "first_date",
        "last_date",
        "n_days",
        "min_rate",
        "max_rate",
        "avg_rate",
        ((F.col("last_rate") / F.col("first_rate") - 1) * 100).alias("change_pct"),
    )


def monthly_ohlc(obs: DataFrame) -> DataFrame:
    s = calendar_summary(obs, "month")
    return s.select(
        *SERIES,
        "month_start",
        F.col("first_rate").alias("open_rate"),
        F.col("max_rate").alias("high_rate"),
        F.col("min_rate").alias("low_rate"),
        F.col("last_rate").alias("close_rate"),
        F.col("avg_rate").alias("avg_rate"),
        "n_days",
    )


def month_end_rates(obs: DataFrame) -> DataFrame:
    last = F.max(F.struct("currency_date", "exchange_rate"))
    return (
        obs.groupBy(*SERIES, F.trunc("currency_date", "month").alias("month_start"))
        .agg(last.alias("l"))
        .select(
            *SERIES,
            "month_start",
            F.col("l.currency_date").alias("currency_date"),
            F.col("l.exchange_rate").alias("exchange_rate"),
        )
    )


def latest_rates(obs: DataFrame, reference_date) -> DataFrame:
    """Latest observation on or before ``reference_date`` per series, with its age in days."""
    ref = F.lit(reference_date).cast("date")
    last = F.max(F.struct("currency_date", "exchange_rate"))
    return (
        obs.where(F.col("currency_date") <= ref)
        .groupBy(*SERIES)
        .agg(last.alias("l"))
        .select(
            *SERIES,
            F.col("l.currency_date").alias("currency_date"),
            F.col("l.exchange_rate").alias("exchange_rate"),
            F.datediff(ref, F.col("l.currency_date")).cast("int").alias("age_days"),
        )
    )


def currency_coverage_by_year(obs: DataFrame) -> DataFrame:
    year = F.year("currency_date")
    days_in_year = F.datediff(
        F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), F.make_date(F.col("year"), F.lit(1), F.lit(1))
    )
    return (
        obs.groupBy("foreign_currency", year.alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.count_distinct("base_currency").alias("n_bases"),
            F.count_distinct("currency_date").alias("n_days"),
        )
        .select(
            "foreign_currency",
            F.col("year").cast("int").alias("year"),
            "n_obs",
            "n_bases",
            "n_days",
            (F.col("n_days") / days_in_year).alias("day_share"),
        )
    )


