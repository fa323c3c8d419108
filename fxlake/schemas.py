"""Declared schemas of the warehouse tables and the landed raw tables.

Payloads are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Rate fact table, one row per base currency, foreign currency and date per load.
RATES = T.StructType(
    [
        T.StructField("uuid", T.StringType()),
        T.StructField("fetch_timestamp", T.TimestampType()),
        T.StructField("currency_date", T.DateType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("foreign_currency", T.StringType()),
        T.StructField("exchange_rate", T.DoubleType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)
RATE_COLUMNS = [f.name for f in RATES.fields]

#: Currency dimension.
CURRENCIES = T.StructType(
    [
        T.StructField("currency_code", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("symbol_native", T.StringType()),
        T.StructField("decimal_digits", T.LongType()),
        T.StructField("rounding", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("name_plural", T.StringType()),
    ]
)
CURRENCY_COLUMNS = [f.name for f in CURRENCIES.fields]
#: The seven attributes of a currency-detail entry.
CURRENCY_ATTRIBUTES = CURRENCY_COLUMNS[1:]

#: Landed daily rate envelopes, one payload per row.
RATE_ENVELOPES = T.StructType(
    [
        T.StructField("envelope_id", T.LongType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

#: Landed history payloads for backfill ranges.
HISTORY_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("range_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

#: Landed currency-detail documents.
NAME_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

#: Requested backfill ranges (both ends included).
BACKFILL_RANGES = T.StructType(
    [
        T.StructField("range_id", T.LongType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

#: Captured HTTP responses of the rate service.
RATE_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("range_id", T.LongType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("date_header", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

#: Schema of every known table, by table name.
TABLES = {
    "fx_rates": RATES,
    "currency_details": CURRENCIES,
    "rate_envelopes": RATE_ENVELOPES,
    "history_payloads": HISTORY_PAYLOADS,
    "name_payloads": NAME_PAYLOADS,
    "backfill_ranges": BACKFILL_RANGES,
    "rate_responses": RATE_RESPONSES,
}
