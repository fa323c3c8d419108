"""History payloads: scrubbing, validation and flattening into rate rows.

A history payload is ``{"data": {"YYYY-MM-DD": {CODE: rate}}}``.  The backfill
downloader can also land a *bundle* ``{"<request date>": "<payload as text>"}``
holding one payload per requested day.  Landed payloads may be pretty-printed
and carry byte-order marks, no-break or zero-width spaces, tabs and NUL
characters, so every value is scrubbed first.

A payload row is rejected as a whole when it is neither form, is not valid
JSON, has a null or non-number rate, or a date key that is not ``yyyy-M-d``
naming a real date.  Accepted rows give one rate row per date key and code;
a date mapped to ``{}`` gives none.

Rates are read through a typed ``MAP<STRING, MAP<STRING, DOUBLE>>`` and their
JSON types are checked once per document from its type description, so no
per-rate VARIANT values are materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.dates import parse_date_key
from fxlake.functions.json import (
    is_single_json_document,
    json_object_map,
    only_numeric_values,
    only_text_values,
    starts_as_object,
)
from fxlake.functions.rounding import round_half_even_exact
from fxlake.functions.text import scrub_nonprintable
from fxlake.operators.envelopes import DEFAULT_BASE, RATE_PLACES, clock_columns

DAYS_TYPE = "map<string,map<string,double>>"


def _parses_as_object(text: Column) -> Column:
    return is_single_json_document(text) & starts_as_object(text)


def _payload_info(doc: Column) -> Column:
    """``struct(is_payload, numeric, days)`` of one payload document (VARIANT).

    ``is_payload``: ``data`` is an object whose values are all objects;
    ``numeric``: every rate is a JSON number; ``days``: the typed rate map.
    """
    data = F.try_variant_get(doc, "$.data", "variant")
    days = F.try_variant_get(data, "$", DAYS_TYPE)
    # The typed read fails for text rates too; only then look at the structure.
    structure = F.when(days.isNotNull(), F.lit(True)).otherwise(
        F.coalesce(
            F.forall(F.map_values(json_object_map(data)), lambda d: json_object_map(d).isNotNull()),
            F.lit(False),
        )
    )
    return F.struct(
        structure.alias("is_payload"),
        only_numeric_values(data, nested=True).alias("numeric"),
        days.alias("days"),
    )


def classify_history(payloads: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``scrubbed``, ``form``, ``status``, ``reason`` and ``days`` to each payload row.

    ``days`` is ``ARRAY<STRUCT<date_key STRING, currency_date DATE,
    rates ARRAY<STRUCT<code STRING, rate DOUBLE>>>>`` for accepted rows.
    """
    df = payloads.withColumn("scrubbed", scrub_nonprintable(F.col(value_col)))
    df = df.withColumn("_v", F.try_parse_json("scrubbed")).withColumn(
        "_syntax_ok", _parses_as_object(F.col("scrubbed")) & F.col("_v").isNotNull()
    )
    has_data = F.try_variant_get("_v", "$.data", "variant").isNotNull()
    df = df.withColumn("_has_data", F.col("_syntax_ok") & has_data)
    # Bundle: an object of strings, each one a payload document.
    inner_texts = F.when(
        F.col("_syntax_ok") & ~F.col("_has_data") & only_text_values(F.col("_v")),
        F.map_values(F.try_variant_get("_v", "$", "map<string,string>")),
    )
    df = df.withColumn(
        "_inner",
        F.transform(
            inner_texts,
            lambda s: F.struct(
                _parses_as_object(s).alias("ok"), F.try_parse_json(s).alias("doc")
            ),
        ),
    )
    df = df.withColumn(
        "_docs",
        F.when(F.col("_has_data"), F.array(_payload_info(F.col("_v")))).when(
            F.col("_inner").isNotNull(),
            F.transform(
                "_inner",
                lambda d: F.when(d["ok"], _payload_info(d["doc"])).otherwise(
                    F.struct(
                        F.lit(False).alias("is_payload"),
                        F.lit(False).alias("numeric"),
                        F.lit(None).cast(DAYS_TYPE).alias("days"),
                    )
                ),
            ),
        ),
    )
    all_payloads = F.forall("_docs", lambda d: d["is_payload"])
    df = df.withColumn(
        "form",
        F.when(F.col("_has_data") & all_payloads, "payload").when(
            ~F.col("_has_data") & all_payloads, "bundle"
        ),
    )
    day_entries = F.flatten(F.transform("_docs", lambda d: F.map_entries(d["days"])))
    df = df.withColumn(
        "_days",
        F.transform(
            day_entries,
            lambda e: F.struct(
                e["key"].alias("date_key"),
                parse_date_key(e["key"]).alias("currency_date"),
                e["value"].alias("codes"),
            ),
        ),
    )
    keys_ok = F.forall("_days", lambda d: d["currency_date"].isNotNull())
    rates_ok = F.forall("_docs", lambda d: d["numeric"])
    n_rates = F.aggregate("_days", F.lit(0), lambda acc, d: acc + F.size(d["codes"]))
    status = (
        F.when(~F.col("_syntax_ok"), "rejected")
        .when(F.col("form").isNull(), "rejected")
        .when(~rates_ok, "rejected")
        .when(~keys_ok, "rejected")
        .when(n_rates == 0, "empty")
        .otherwise("loaded")
    )
    reason = (
        F.when(~F.col("_syntax_ok"), "value is not exactly one JSON object")
        .when(F.col("form").isNull(), "neither a history payload nor a bundle of payloads")
        .when(~rates_ok, "a rate is null or not a number")
        .when(~keys_ok, "a date key is not a real yyyy-M-d date")
    )
    days = F.transform(
        "_days",
        lambda d: F.struct(
            d["date_key"].alias("date_key"),
            d["currency_date"].alias("currency_date"),
            F.transform(
                F.map_entries(d["codes"]),
                lambda e: F.struct(
                    e["key"].alias("code"),
                    round_half_even_exact(e["value"], RATE_PLACES).alias("rate"),
                ),
            ).alias("rates"),
        ),
    )
    df = (
        df.withColumn("status", status)
        .withColumn("reason", reason)
        .withColumn("days", F.when(F.col("status").isin("loaded", "empty"), days))
    )
    return df.drop("_v", "_syntax_ok", "_has_data", "_inner", "_docs", "_days")


def history_day_rows(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per accepted payload, date key and code: ``date_key, currency_date, code, rate``.

    ``days`` is null for rejected rows.  Outer generators with a filter on the
    generated column keep Spark from pushing an inferred ``size(days) > 0``
    filter (and with it the whole classification) down to the scan.
    """
    keep = keep or []
    days = classified.select(*keep, F.inline_outer("days"))
    rows = days.select(*keep, "date_key", "currency_date", F.inline_outer("rates"))
    return rows.where(F.col("code").isNotNull())


def history_rate_rows(
    classified: DataFrame,
    run_date=None,
    clock=None,
    base_currency: str = DEFAULT_BASE,
    keep: list[str] | None = None,
) -> DataFrame:
    """Rows of the rates table from accepted history payloads.

    ``uuid`` is code + '/' + the date key verbatim (unpadded keys stay unpadded).
    """
    fetch_ts, ingest = clock_columns(run_date, clock)
    keep = keep or []
    rows = history_day_rows(classified, keep)
    return rows.select(
        F.concat(F.col("code"), F.lit("/"), F.col("date_key")).alias("uuid"),
        fetch_ts.alias("fetch_timestamp"),
        F.col("currency_date"),
        F.lit(base_currency).alias("base_currency"),
        F.col("code").alias("foreign_currency"),
        F.col("rate").alias("exchange_rate"),
        ingest.alias("ingest_date"),
        *keep,
    )


def rejected_history(classified: DataFrame) -> DataFrame:
    """Quarantine rows: rejected history payloads with id and reason."""
    return classified.where(F.col("status") == "rejected").select(
        "payload_id", "range_id", "landed_at", "reason", "value"
    )
