"""Analytics over the rate table, as ``(spark, tables_dir)`` queries.

Most queries start from *observations* - one current rate per base, foreign
currency and date (see :mod:`fxlake.operators.observations`).  Where a query's
result can be stated in SQL, an equivalent statement (DuckDB dialect, tables
registered as views under their names) sits beside it and the tests compare
the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import crossrates, graph, models, quality, series, sketches
from fxlake.operators.observations import latest_per_key, observations, snapshot_as_of
from fxlake.session import configure
from fxlake.sources.tables import read_table, table_path

#: Observations: latest fetch per base, foreign currency and date, positive rates only.
OBSERVATIONS_CTE = """
obs AS (
  SELECT base_currency, foreign_currency, currency_date, exchange_rate FROM (
    SELECT *, row_number() OVER (
      PARTITION BY base_currency, foreign_currency, currency_date
      ORDER BY fetch_timestamp DESC, ingest_date DESC, exchange_rate DESC) AS rn
    FROM fx_rates WHERE currency_date IS NOT NULL AND exchange_rate > 0) WHERE rn = 1)
"""

#: Latest row per key among non-null dates and rates, all seven columns.
DEDUPE_RATES_LATEST_SQL = """
SELECT uuid, fetch_timestamp, currency_date, base_currency, foreign_currency, exchange_rate, ingest_date
FROM (SELECT *, row_number() OVER (
        PARTITION BY base_currency, foreign_currency, currency_date
        ORDER BY fetch_timestamp DESC, ingest_date DESC, exchange_rate DESC, uuid DESC) AS rn
      FROM fx_rates WHERE currency_date IS NOT NULL AND exchange_rate IS NOT NULL)
WHERE rn = 1
"""

SNAPSHOT_AS_OF_SQL = """
SELECT uuid, fetch_timestamp, currency_date, base_currency, foreign_currency, exchange_rate, ingest_date
FROM (SELECT *, row_number() OVER (
        PARTITION BY base_currency, foreign_currency, currency_date
        ORDER BY fetch_timestamp DESC, ingest_date DESC, exchange_rate DESC, uuid DESC) AS rn
      FROM fx_rates WHERE currency_date IS NOT NULL AND exchange_rate IS NOT NULL
        AND ingest_date <= DATE '2022-01-01')
WHERE rn = 1
"""

DAILY_RATE_CHANGES_SQL = "WITH " + OBSERVATIONS_CTE + """
, p AS (SELECT *, lag(currency_date) OVER w AS prev_date, lag(exchange_rate) OVER w AS prev_rate
        FROM obs WINDOW w AS (PARTITION BY base_currency, foreign_currency ORDER BY currency_date))
SELECT base_currency, foreign_currency, currency_date, exchange_rate, prev_date, prev_rate,
       (exchange_rate - prev_rate) / prev_rate * 100 AS pct_change
FROM p WHERE prev_date IS NOT NULL
"""

RATE_CALENDAR_GAPS_SQL = "WITH " + OBSERVATIONS_CTE + """
, n AS (SELECT *, lead(currency_date) OVER (PARTITION BY base_currency, foreign_currency
                                             ORDER BY currency_date) AS next_date FROM obs)
SELECT base_currency, foreign_currency,
       CAST(currency_date + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(next_date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(next_date - currency_date - 1 AS INTEGER) AS n_missing
FROM n WHERE next_date - currency_date > 1
"""

TOP_MOVERS_DAILY_SQL = "WITH " + OBSERVATIONS_CTE + """
, p AS (SELECT *, lag(currency_date) OVER w AS prev_date, lag(exchange_rate) OVER w AS prev_rate
        FROM obs WINDOW w AS (PARTITION BY base_currency, foreign_currency ORDER BY currency_date))
, m AS (SELECT base_currency, currency_date, foreign_currency,
               (exchange_rate / prev_rate - 1) * 100 AS pct_change
        FROM p WHERE prev_date = CAST(currency_date - INTERVAL 1 DAY AS DATE))
, r AS (SELECT *, row_number() OVER (PARTITION BY base_currency, currency_date
                                     ORDER BY abs(pct_change) DESC, foreign_currency ASC) AS move_rank
        FROM m)
SELECT base_currency, currency_date, CAST(move_rank AS INTEGER) AS move_rank, foreign_currency, pct_change
FROM r WHERE move_rank <= 3
"""

MONTHLY_OHLC_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT base_currency, foreign_currency, CAST(date_trunc('month', currency_date) AS DATE) AS month_start,
       arg_min(exchange_rate, currency_date) AS open_rate, max(exchange_rate) AS high_rate,
       min(exchange_rate) AS low_rate, arg_max(exchange_rate, currency_date) AS close_rate,
       avg(exchange_rate) AS avg_rate, count(*) AS n_days
FROM obs GROUP BY 1, 2, 3
"""

MONTH_END_RATES_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT base_currency, foreign_currency, CAST(date_trunc('month', currency_date) AS DATE) AS month_start,
       max(currency_date) AS currency_date, arg_max(exchange_rate, currency_date) AS exchange_rate
FROM obs GROUP BY 1, 2, 3
"""

YEARLY_RATE_SUMMARY_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT base_currency, foreign_currency, CAST(year(currency_date) AS INTEGER) AS year,
       min(currency_date) AS first_date, max(currency_date) AS last_date, count(*) AS n_days,
       min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate, avg(exchange_rate) AS avg_rate,
       (arg_max(exchange_rate, currency_date) / arg_min(exchange_rate, currency_date) - 1) * 100
         AS change_pct
FROM obs GROUP BY 1, 2, 3
"""

LATEST_RATES_CURRENT_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT base_currency, foreign_currency, max(currency_date) AS currency_date,
       arg_max(exchange_rate, currency_date) AS exchange_rate,
       CAST(DATE '2024-12-31' - max(currency_date) AS INTEGER) AS age_days
FROM obs WHERE currency_date <= DATE '2024-12-31' GROUP BY 1, 2
"""

CURRENCY_COVERAGE_BY_YEAR_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT foreign_currency, CAST(y AS INTEGER) AS year, count(*) AS n_obs,
       count(DISTINCT base_currency) AS n_bases, count(DISTINCT currency_date) AS n_days,
       count(DISTINCT currency_date) / (make_date(y + 1, 1, 1) - make_date(y, 1, 1)) AS day_share
FROM (SELECT *, year(currency_date) AS y FROM obs) GROUP BY foreign_currency, y
"""

RATES_PIVOT_MAJORS_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT base_currency, currency_date,
       max(exchange_rate) FILTER (WHERE foreign_currency = 'USD') AS usd,
       max(exchange_rate) FILTER (WHERE foreign_currency = 'EUR') AS eur,
       max(exchange_rate) FILTER (WHERE foreign_currency = 'GBP') AS gbp,
       max(exchange_rate) FILTER (WHERE foreign_currency = 'JPY') AS jpy,
       max(exchange_rate) FILTER (WHERE foreign_currency = 'CHF') AS chf
FROM obs WHERE foreign_currency IN ('USD', 'EUR', 'GBP', 'JPY', 'CHF') GROUP BY 1, 2
"""

REBASE_RATES_USD_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT o.base_currency, o.currency_date, o.foreign_currency, o.exchange_rate / u.exchange_rate AS usd_rate
FROM obs o JOIN obs u ON o.base_currency = u.base_currency AND o.currency_date = u.currency_date
 AND u.foreign_currency = 'USD'
WHERE o.foreign_currency <> 'USD'
"""

CROSS_RATES_MAJORS_SQL = "WITH " + OBSERVATIONS_CTE + """
, m AS (SELECT * FROM obs WHERE foreign_currency IN
        ('USD', 'EUR', 'GBP', 'JPY', 'CHF', 'CAD', 'AUD', 'CNY', 'SGD', 'HKD'))
SELECT a.base_currency, a.currency_date, a.foreign_currency AS from_currency,
       b.foreign_currency AS to_currency, b.exchange_rate / a.exchange_rate AS cross_rate
FROM m a JOIN m b ON a.base_currency = b.base_currency AND a.currency_date = b.currency_date
WHERE a.foreign_currency <> b.foreign_currency
"""

RATE_PERCENTILE_BANDS_SQL = "WITH " + OBSERVATIONS_CTE + """
, r AS (SELECT base_currency, foreign_currency, CAST(year(currency_date) AS INTEGER) AS year, exchange_rate,
               row_number() OVER (PARTITION BY base_currency, foreign_currency, year(currency_date)
                                  ORDER BY exchange_rate) AS pos,
               count(*) OVER (PARTITION BY base_currency, foreign_currency, year(currency_date)) AS n
        FROM obs)
SELECT base_currency, foreign_currency, year, max(n) AS n_obs,
       max(exchange_rate) FILTER (WHERE pos = ceil(n * 0.1)) AS p10,
       max(exchange_rate) FILTER (WHERE pos = ceil(n * 0.5)) AS p50,
       max(exchange_rate) FILTER (WHERE pos = ceil(n * 0.9)) AS p90
FROM r GROUP BY 1, 2, 3
"""

STALE_RATE_RUNS_SQL = "WITH " + OBSERVATIONS_CTE + """
, s AS (SELECT *, CASE WHEN lag(exchange_rate) OVER w = exchange_rate THEN 0 ELSE 1 END AS st
        FROM obs WINDOW w AS (PARTITION BY base_currency, foreign_currency ORDER BY currency_date))
, g AS (SELECT *, sum(st) OVER (PARTITION BY base_currency, foreign_currency ORDER BY currency_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s)
SELECT base_currency, foreign_currency, min(currency_date) AS run_start, max(currency_date) AS run_end,
       count(*) AS n_obs, min(exchange_rate) AS exchange_rate
FROM g GROUP BY base_currency, foreign_currency, run HAVING count(*) >= 5
"""

RATE_OUTLIERS_ZSCORE_SQL = "WITH " + OBSERVATIONS_CTE + """
, r AS (SELECT *, ln(exchange_rate / lag(exchange_rate) OVER (PARTITION BY base_currency, foreign_currency
                                                             ORDER BY currency_date)) AS log_return FROM obs)
, s AS (SELECT *, count(log_return) OVER w AS n, avg(log_return) OVER w AS mu,
               stddev_samp(log_return) OVER w AS sd
        FROM r WINDOW w AS (PARTITION BY base_currency, foreign_currency))
SELECT base_currency, foreign_currency, currency_date, exchange_rate, log_return,
       (log_return - mu) / sd AS z_score
FROM s WHERE log_return IS NOT NULL AND n >= 10 AND sd > 0 AND abs((log_return - mu) / sd) > 4
"""

ROLLING_VOLATILITY_30D_SQL = "WITH " + OBSERVATIONS_CTE + """
, r AS (SELECT *, ln(exchange_rate / lag(exchange_rate) OVER (PARTITION BY base_currency, foreign_currency
                                                             ORDER BY currency_date)) AS log_return FROM obs)
SELECT base_currency, foreign_currency, currency_date, count(log_return) OVER w AS n_returns,
       CASE WHEN count(log_return) OVER w >= 2 THEN stddev_samp(log_return) OVER w END AS volatility_30d
FROM r WINDOW w AS (PARTITION BY base_currency, foreign_currency ORDER BY currency_date
                    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

RATE_CORRELATION_MAJORS_SQL = "WITH " + OBSERVATIONS_CTE + """
, p AS (SELECT *, lag(currency_date) OVER w AS prev_date, lag(exchange_rate) OVER w AS prev_rate
        FROM obs WHERE foreign_currency IN ('USD', 'EUR', 'GBP', 'JPY', 'CHF')
        WINDOW w AS (PARTITION BY base_currency, foreign_currency ORDER BY currency_date))
, r AS (SELECT base_currency, currency_date, foreign_currency, ln(exchange_rate / prev_rate) AS r
        FROM p WHERE prev_date = CAST(currency_date - INTERVAL 1 DAY AS DATE))
, j AS (SELECT a.base_currency, a.foreign_currency AS currency_a, b.foreign_currency AS currency_b,
               a.r AS ra, b.r AS rb
        FROM r a JOIN r b ON a.base_currency = b.base_currency AND a.currency_date = b.currency_date
        WHERE a.foreign_currency < b.foreign_currency)
SELECT base_currency, currency_a, currency_b, count(*) AS n_days,
       CASE WHEN count(*) >= 3 AND var_samp(ra) > 0 AND var_samp(rb) > 0 THEN corr(ra, rb) END AS correlation
FROM j GROUP BY 1, 2, 3
"""

BASE_CURRENCY_ACTIVITY_SQL = """
SELECT base_currency, count(*) AS n_rows, count(DISTINCT foreign_currency) AS n_series,
       count(DISTINCT CASE WHEN currency_date IS NOT NULL THEN (foreign_currency, currency_date) END) AS n_keys,
       min(currency_date) AS first_date, max(currency_date) AS last_date,
       count(DISTINCT date_trunc('second', fetch_timestamp)) AS n_loads
FROM fx_rates GROUP BY 1
"""

RATE_KEY_CONFLICTS_SQL = """
SELECT uuid, count(*) AS n_rows, count(DISTINCT exchange_rate) AS n_rates,
       count(DISTINCT base_currency) AS n_bases, min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate
FROM fx_rates GROUP BY uuid HAVING count(DISTINCT exchange_rate) > 1
"""

RATE_REVISIONS_SQL = """
SELECT base_currency, foreign_currency, currency_date,
       arg_min(exchange_rate, (fetch_timestamp, exchange_rate)) AS first_rate, min(fetch_timestamp) AS first_fetch,
       arg_max(exchange_rate, (fetch_timestamp, exchange_rate)) AS last_rate, max(fetch_timestamp) AS last_fetch,
       count(DISTINCT exchange_rate) AS n_versions,
       CASE WHEN arg_min(exchange_rate, (fetch_timestamp, exchange_rate)) <> 0 THEN
         (arg_max(exchange_rate, (fetch_timestamp, exchange_rate))
          / arg_min(exchange_rate, (fetch_timestamp, exchange_rate)) - 1) * 100 END AS change_pct
FROM fx_rates WHERE currency_date IS NOT NULL AND exchange_rate IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT exchange_rate) >= 2
"""

UNMATCHED_CURRENCY_CODES_SQL = """
SELECT foreign_currency, count(*) AS n_rows, count(DISTINCT base_currency) AS n_bases,
       min(currency_date) AS first_date, max(currency_date) AS last_date
FROM fx_rates WHERE foreign_currency NOT IN (SELECT currency_code FROM currency_details
                                             WHERE currency_code IS NOT NULL)
GROUP BY 1
"""

ORPHAN_DIMENSION_CODES_SQL = """
SELECT * FROM currency_details c
WHERE NOT EXISTS (SELECT 1 FROM fx_rates f WHERE f.foreign_currency = c.currency_code)
"""

INGEST_LAG_PROFILE_SQL = """
WITH l AS (SELECT *, ingest_date - currency_date AS lag FROM fx_rates WHERE currency_date IS NOT NULL)
SELECT CAST(year(ingest_date) AS INTEGER) AS ingest_year,
       CASE WHEN lag < 0 THEN 'early' WHEN lag = 0 THEN 'same_day' WHEN lag <= 5 THEN '1-5'
            WHEN lag <= 30 THEN '6-30' WHEN lag <= 365 THEN '31-365' ELSE 'over_365' END AS bucket,
       count(*) AS n_rows, count(DISTINCT (base_currency, foreign_currency)) AS n_series,
       CAST(max(lag) AS INTEGER) AS max_lag
FROM l GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = """
SELECT uuid, base_currency, foreign_currency, currency_date, ingest_date,
       CAST(ingest_date - currency_date AS INTEGER) AS lag_days
FROM fx_rates
WHERE currency_date IS NOT NULL AND ingest_date NOT IN (DATE '2020-06-15', DATE '2023-12-18')
  AND ingest_date - currency_date > 5
"""

INGEST_PARTITION_COUNTS_SQL = """
SELECT ingest_date, count(*) AS n_rows,
       count(DISTINCT CASE WHEN currency_date IS NOT NULL
                      THEN (base_currency, foreign_currency, currency_date) END) AS n_keys,
       count(DISTINCT base_currency) AS n_bases, min(currency_date) AS min_currency_date,
       max(currency_date) AS max_currency_date,
       count(*) FILTER (WHERE exchange_rate IS NULL) AS n_null_rates
FROM fx_rates GROUP BY 1
"""

ENRICH_RATES_WITH_NAMES_SQL = "WITH " + OBSERVATIONS_CTE + """
, d AS (SELECT currency_code, min(name) AS name FROM currency_details GROUP BY 1)
SELECT o.base_currency, o.foreign_currency, o.currency_date, o.exchange_rate, d.name,
       d.currency_code IS NOT NULL AS matched
FROM obs o LEFT JOIN d ON o.foreign_currency = d.currency_code
"""

DIMENSION_KEY_ISSUES_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY currency_code) AS n_same FROM currency_details),
i AS (
  SELECT currency_code, 'duplicate_key' AS issue FROM c WHERE n_same > 1
  UNION ALL SELECT currency_code, 'untrimmed_key' FROM c WHERE currency_code <> trim(currency_code)
  UNION ALL SELECT currency_code, 'not_upper_case' FROM c WHERE currency_code <> upper(currency_code)
  UNION ALL SELECT currency_code, 'code_mismatch' FROM c WHERE code IS NULL OR code <> currency_code
  UNION ALL SELECT currency_code, 'null_name' FROM c WHERE name IS NULL)
SELECT currency_code, issue, count(*) AS n_rows FROM i GROUP BY 1, 2
"""

FORWARD_FILL_RATES_SQL = "WITH " + OBSERVATIONS_CTE + """
, n AS (SELECT *, lead(currency_date) OVER (PARTITION BY base_currency, foreign_currency
                                             ORDER BY currency_date) AS next_date FROM obs)
SELECT base_currency, foreign_currency, CAST(d AS DATE) AS currency_date, exchange_rate,
       currency_date AS source_date, CAST(d AS DATE) <> currency_date AS filled
FROM n, unnest(generate_series(currency_date::TIMESTAMP,
                               coalesce(next_date - 1, currency_date)::TIMESTAMP, INTERVAL 1 DAY)) AS t(d)
"""


def _rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "fx_rates")


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observations(_rates(spark, tables_dir))


def dedupe_rates_latest(spark, tables_dir):
    """One current row per base, foreign currency and date, most recently fetched."""
    return latest_per_key(_rates(spark, tables_dir), positive_only=False)


def rates_snapshot_as_of(spark, tables_dir, as_of: dt.date = dt.date(2022, 1, 1)):
    """The rate table as it stood after ingestion date ``as_of``."""
    return snapshot_as_of(_rates(spark, tables_dir), as_of)


def daily_rate_changes(spark, tables_dir):
    return series.daily_rate_changes(_obs(spark, tables_dir))


def rate_calendar_gaps(spark, tables_dir):
    return series.rate_calendar_gaps(_obs(spark, tables_dir))


def stale_rate_runs(spark, tables_dir, min_run: int = 5):
    return series.stale_rate_runs(_obs(spark, tables_dir), min_run)


def rate_outliers_zscore(spark, tables_dir, threshold: float = 4.0):
    return series.rate_outliers_zscore(_obs(spark, tables_dir), threshold)


def top_movers_daily(spark, tables_dir, k: int = 3):
    return series.top_movers_daily(_obs(spark, tables_dir), k)


def rate_change_streaks(spark, tables_dir):
    return series.rate_change_streaks(_obs(spark, tables_dir))


def ewma_rates(spark, tables_dir, alpha: float = 0.1):
    return series.ewma_rates(_obs(spark, tables_dir), alpha)


def rolling_volatility_30d(spark, tables_dir):
    return series.rolling_volatility(_obs(spark, tables_dir), 30)


def forward_fill_rates(spark, tables_dir):
    return series.forward_fill(_obs(spark, tables_dir))


def rate_percentile_bands(spark, tables_dir):
    return series.percentile_bands(_obs(spark, tables_dir))


def yearly_rate_summary(spark, tables_dir):
    return series.yearly_rate_summary(_obs(spark, tables_dir))


def monthly_ohlc(spark, tables_dir):
    return series.monthly_ohlc(_obs(spark, tables_dir))


def month_end_rates(spark, tables_dir):
    return series.month_end_rates(_obs(spark, tables_dir))


def latest_rates_current(spark, tables_dir, reference_date: dt.date = dt.date(2024, 12, 31)):
    return series.latest_rates(_obs(spark, tables_dir), reference_date)


def currency_coverage_by_year(spark, tables_dir):
    return series.currency_coverage_by_year(_obs(spark, tables_dir))


def cross_rates_majors(spark, tables_dir):
    return crossrates.cross_rates(_obs(spark, tables_dir))


def rebase_rates_usd(spark, tables_dir):
    return crossrates.rebase(_obs(spark, tables_dir), "USD")


def rates_pivot_majors(spark, tables_dir):
    return crossrates.pivot_majors(_obs(spark, tables_dir))


def rate_correlation_majors(spark, tables_dir):
    return crossrates.return_correlations(_obs(spark, tables_dir))


def arbitrage_cycles(spark, tables_dir):
    return crossrates.arbitrage_cycles(_obs(spark, tables_dir))


def currency_graph_components(spark, tables_dir):
    return graph.connected_components(_rates(spark, tables_dir))


def conversion_reachability(spark, tables_dir, source: str = "INR"):
    return graph.reachability(_rates(spark, tables_dir), source)


def forecast_next_day_rates(spark, tables_dir):
    return models.forecast_next_day(_obs(spark, tables_dir))


def cluster_currency_returns(spark, tables_dir):
    return models.cluster_currencies(_obs(spark, tables_dir))


def rate_anomaly_model(spark, tables_dir):
    return models.anomaly_scores(_obs(spark, tables_dir))


def base_currency_activity(spark, tables_dir):
    return quality.base_currency_activity(_rates(spark, tables_dir))


def rate_key_conflicts(spark, tables_dir):
    return quality.rate_key_conflicts(_rates(spark, tables_dir))


def rate_revisions(spark, tables_dir):
    return quality.rate_revisions(_rates(spark, tables_dir))


def ingest_lag_profile(spark, tables_dir):
    return quality.ingest_lag_profile(_rates(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    return quality.late_arrivals(_rates(spark, tables_dir))


def ingest_partition_counts(spark, tables_dir):
    return quality.ingest_partition_counts(_rates(spark, tables_dir))


def unmatched_currency_codes(spark, tables_dir):
    return quality.unmatched_currency_codes(
        _rates(spark, tables_dir), read_table(spark, tables_dir, "currency_details")
    )


def orphan_dimension_codes(spark, tables_dir):
    return quality.orphan_dimension_codes(
        _rates(spark, tables_dir), read_table(spark, tables_dir, "currency_details")
    )


def dimension_key_issues(spark, tables_dir):
    configure(spark)
    return quality.dimension_key_issues(read_table(spark, tables_dir, "currency_details"))


def enrich_rates_with_names(spark, tables_dir):
    return quality.enrich_with_names(
        _obs(spark, tables_dir), read_table(spark, tables_dir, "currency_details")
    )


def approx_rate_quantiles(spark, tables_dir):
    return sketches.approx_rate_quantiles(_rates(spark, tables_dir))


def approx_distinct_keys(spark, tables_dir):
    return sketches.approx_distinct_keys(_rates(spark, tables_dir))


def heavy_hitter_currencies(spark, tables_dir):
    return sketches.heavy_hitters(_rates(spark, tables_dir))


def sample_rates_per_currency(spark, tables_dir, fraction: float = 0.01, seed: int = 7):
    row_id = ["_file", "_row"]
    rates = spark.read.parquet(table_path(tables_dir, "fx_rates")).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    return sketches.sample_per_currency(rates, row_id, fraction, seed)
