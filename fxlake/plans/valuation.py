"""Indices, consistent values and price lists over a folder of tables, as ``(spark, tables_dir)`` queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import currency_values
from fxlake.operators.names import classify_names, currency_rows
from fxlake.operators.observations import observations
from fxlake.plans.analytics import OBSERVATIONS_CTE
from fxlake.session import configure
from fxlake.sources.tables import read_payload_table, read_table

EFFECTIVE_RATE_INDEX_SQL = "WITH " + OBSERVATIONS_CTE + """
, basket AS (SELECT unnest(['USD', 'EUR', 'GBP', 'JPY', 'CHF', 'CAD', 'AUD', 'CNY', 'SGD', 'HKD']) AS code)
, days AS (SELECT base_currency, currency_date, count(*) AS n_observed
           FROM obs WHERE foreign_currency IN (FROM basket) GROUP BY ALL)
, known AS (
  SELECT d.base_currency, d.currency_date, d.n_observed, avg(ln(o.exchange_rate)) AS level
  FROM (SELECT * FROM days, basket) d ASOF JOIN obs o
    ON d.base_currency = o.base_currency AND d.code = o.foreign_currency AND d.currency_date >= o.currency_date
  GROUP BY ALL HAVING count(*) = 10)
SELECT base_currency, currency_date,
       100 * exp(level - first_value(level) OVER (PARTITION BY base_currency ORDER BY currency_date)) AS index_value,
       n_observed
FROM known
"""


def effective_rate_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength of every base currency against an equally weighted basket of ten majors, day by day."""
    configure(spark)
    return currency_values.strength_index(observations(read_table(spark, tables_dir, "fx_rates")))


def consistent_currency_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rupee value per currency and date, fitted to the quotes of all base currencies."""
    configure(spark)
    return currency_values.consistent_values(observations(read_table(spark, tables_dir, "fx_rates")))


def publish_price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All parts priced in every currency at its latest rupee rate.

    Currencies come from the newest currency-detail document that is valid.
    """
    configure(spark)
    documents = classify_names(read_payload_table(spark, tables_dir, "name_payloads")).where("accepted")
    newest = documents.agg(F.max(F.struct("landed_at", "payload_id")).alias("b")).select("b.payload_id")
    currencies = currency_rows(documents.join(newest, "payload_id"))
    rates = currency_values.latest_rates(observations(read_table(spark, tables_dir, "fx_rates")))
    return currency_values.price_list(read_table(spark, tables_dir, "part"), currencies, rates)
