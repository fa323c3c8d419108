"""Daily rate envelopes: validation and flattening into rate rows.

An envelope is one JSON object ``{"meta": {"last_updated_at": <HTTP date>},
"data": {CODE: rate, ...}}`` as landed by the daily fetcher.  Each envelope is
classified on its own row (no shuffle):

``blank``     the value is empty or white space; skipped.
``rejected``  not exactly one JSON object, ``meta`` null or not an object, a
              non-empty ``last_updated_at`` that is not an HTTP date, or - once
              dated - ``data`` null or not an object, or a rate that is null or
              not a number.
``undated``   ``meta`` or a non-empty ``last_updated_at`` is missing: no rows.
``empty``     dated, but ``data`` is missing or ``{}``: no rows.
``loaded``    one rate row per distinct code; a repeated code keeps its last value.

Checks apply in that order, so an undated envelope with bad rates is ``undated``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.dates import http_date_to_timestamp
from fxlake.functions.json import (
    is_single_json_document,
    json_object_map,
    only_numeric_values,
    starts_as_object,
)
from fxlake.functions.rounding import round_half_even_exact
from fxlake.functions.text import is_blank

#: Base currency of the rate service account; rates are foreign units per base unit.
DEFAULT_BASE = "INR"
#: Decimal places kept for stored rates.
RATE_PLACES = 6

ENVELOPE_STATUS = ("blank", "rejected", "undated", "empty", "loaded")


def _lit_or_col(value, default: Column) -> Column:
    if value is None:
        return default
    if isinstance(value, Column):
        return value
    return F.lit(value)


#: Declared shape of a daily envelope.
ENVELOPE_TYPE = "struct<meta:struct<last_updated_at:string>,data:map<string,double>>"


def decode_envelopes(envelopes: DataFrame, value_col: str = "value") -> DataFrame:
    """Envelopes decoded into the declared shape ``meta.last_updated_at``, ``data``.

    Values that are not one JSON object decode to null; ``data`` is null when
    missing, not an object or holding a rate that does not read as a number.
    """
    v = F.try_parse_json(F.col(value_col))
    ok = is_single_json_document(value_col) & starts_as_object(value_col)
    decoded = F.try_variant_get(v, "$", ENVELOPE_TYPE)
    return envelopes.withColumn("envelope", F.when(ok, decoded))


def encode_envelopes(decoded: DataFrame, col: str = "envelope") -> DataFrame:
    """Decoded envelopes as JSON text; a null header is written as ``null``."""
    return decoded.withColumn("value", F.to_json(F.col(col), {"ignoreNullFields": "false"}))


def clock_columns(run_date=None, clock=None) -> tuple[Column, Column]:
    """``(fetch_timestamp, ingest_date)`` for a load run.

    ``clock`` (datetime or Column) defaults to the current time and is truncated
    to the second; ``run_date`` defaults to the UTC date of the clock.
    """
    if clock is None:
        clock = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    ts = F.date_trunc("second", _lit_or_col(clock, F.current_timestamp()).cast("timestamp"))
    if run_date is None:
        ingest = F.to_date(ts)
    else:
        ingest = _lit_or_col(run_date, F.current_date()).cast("date")
    return ts, ingest


def header_date_text(value: Column | str) -> Column:
    """The text of ``meta.last_updated_at``, without blanks around it; null where the payload has none.

    A value that is not exactly one JSON object has no header.
    """
    value = F.col(value) if isinstance(value, str) else value
    header = F.try_variant_get(F.try_parse_json(value), "$.meta.last_updated_at", "string")
    return F.trim(F.when(is_single_json_document(value) & starts_as_object(value), header))


def classify_envelopes(envelopes: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``status``, ``reason``, ``header_ts``, ``header_date`` and ``rates`` to each envelope.

    ``rates`` is ``ARRAY<STRUCT<code STRING, rate DOUBLE>>`` (rounded rates),
    set for ``loaded`` envelopes only.
    """
    value = F.col(value_col)
    parsed = envelopes.withColumn("_v", F.try_parse_json(value)).withColumn(
        "_syntax_ok",
        is_single_json_document(value) & starts_as_object(value) & F.col("_v").isNotNull(),
    )
    parsed = (
        parsed.withColumn("_meta", F.try_variant_get("_v", "$.meta", "variant"))
        .withColumn("_data", F.try_variant_get("_v", "$.data", "variant"))
        .withColumn("_meta_obj", json_object_map(F.col("_meta")).isNotNull())
        .withColumn("_lu", F.try_variant_get("_meta", "$.last_updated_at", "variant"))
    )
    lu = F.col("_lu")
    lu_is_string = F.coalesce(F.schema_of_variant(lu) == "STRING", F.lit(False))
    lu_text = F.when(lu_is_string, F.try_variant_get(lu, "$", "string"))
    lu_missing = lu.isNull() | F.is_variant_null(lu) | (lu_is_string & (lu_text == ""))
    parsed = parsed.withColumn("_lu_missing", lu_missing).withColumn(
        "header_ts",
        F.when(
            F.col("_syntax_ok") & F.col("_meta_obj") & ~lu_missing, http_date_to_timestamp(lu_text)
        ),
    )
    # ``data`` as a typed map; the type check runs once on the whole object.
    parsed = parsed.withColumn("_data_map", F.try_variant_get("_data", "$", "map<string,double>"))
    data_is_object = F.coalesce(F.schema_of_variant("_data").startswith("OBJECT<"), F.lit(False))
    bad_rate = data_is_object & ~only_numeric_values(F.col("_data"))

    meta_present = F.col("_meta").isNotNull()
    status = (
        F.when(is_blank(value), "blank")
        .when(~F.col("_syntax_ok"), "rejected")
        .when(meta_present & ~F.col("_meta_obj"), "rejected")
        .when(~meta_present | F.col("_lu_missing"), "undated")
        .when(F.col("header_ts").isNull(), "rejected")
        .when(F.col("_data").isNull(), "empty")
        .when(bad_rate, "rejected")
        .when(F.col("_data_map").isNull(), "rejected")
        .when(F.size("_data_map") == 0, "empty")
        .otherwise("loaded")
    )
    reason = (
        F.when(is_blank(value), None)
        .when(~F.col("_syntax_ok"), "value is not exactly one JSON object")
        .when(meta_present & ~F.col("_meta_obj"), "meta is null or not an object")
        .when(~meta_present | F.col("_lu_missing"), None)
        .when(F.col("header_ts").isNull(), "last_updated_at is not an HTTP date in GMT or UTC")
        .when(F.col("_data").isNull(), None)
        .when(bad_rate, "a rate is null or not a number")
        .when(F.col("_data_map").isNull(), "data is null or not an object")
    )
    rates = F.transform(
        F.map_entries("_data_map"),
        lambda e: F.struct(
            e["key"].alias("code"), round_half_even_exact(e["value"], RATE_PLACES).alias("rate")
        ),
    )
    out = (
        parsed.withColumn("status", status)
        .withColumn("reason", reason)
        .withColumn("header_date", F.to_date("header_ts"))
        .withColumn("rates", F.when(F.col("status") == "loaded", rates))
    )
    return out.drop("_v", "_syntax_ok", "_meta", "_data", "_meta_obj", "_lu", "_lu_missing", "_data_map")


def explode_rates(classified: DataFrame, keep: list[str]) -> DataFrame:
    """One row per code of the loaded envelopes: ``keep`` columns, ``code``, ``rate``.

    ``rates`` is null unless the envelope loaded.  The outer form of the
    generator is used and empty results are filtered on the generated column:
    a plain ``inline`` makes Spark infer a ``size(rates) > 0`` filter and push
    it to the scan, which would evaluate the whole classification twice.
    """
    return classified.select(*keep, F.inline_outer("rates")).where(F.col("code").isNotNull())


def envelope_rate_rows(
    classified: DataFrame,
    run_date=None,
    clock=None,
    base_currency: str = DEFAULT_BASE,
    keep: list[str] | None = None,
) -> DataFrame:
    """Flatten ``loaded`` envelopes into rows of the rates table.

    ``keep`` lists extra envelope columns carried along (e.g. ``envelope_id``).
    """
    fetch_ts, ingest = clock_columns(run_date, clock)
    keep = keep or []
    rows = explode_rates(classified, [*keep, "header_date"])
    date_text = F.date_format("header_date", "yyyy-MM-dd")
    return rows.select(
        F.concat(F.col("code"), F.lit("/"), date_text).alias("uuid"),
        fetch_ts.alias("fetch_timestamp"),
        F.col("header_date").alias("currency_date"),
        F.lit(base_currency).alias("base_currency"),
        F.col("code").alias("foreign_currency"),
        F.col("rate").alias("exchange_rate"),
        ingest.alias("ingest_date"),
        *keep,
    )


def rejected_envelopes(classified: DataFrame) -> DataFrame:
    """Quarantine rows: rejected envelopes with their id, reason and raw value."""
    return classified.where(F.col("status") == "rejected").select(
        "envelope_id", "object_name", "landed_at", "reason", "value"
    )
