"""Currency-detail documents: validation and flattening into the dimension.

A document is ``{"data": {CODE: {symbol, name, symbol_native, decimal_digits,
rounding, code, name_plural}}}``.  It is accepted when it is one JSON object
with a ``data`` object whose entries are objects carrying all seven
attributes (an attribute may be null; extra attributes are ignored).  A
repeated code keeps its last entry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.functions.json import is_single_json_document, json_object_map, starts_as_object
from fxlake.schemas import CURRENCIES, CURRENCY_ATTRIBUTES


def classify_names(payloads: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``accepted`` and ``entries`` (``MAP<STRING, VARIANT>``) to each document row."""
    value = F.col(value_col)
    df = payloads.withColumn("_v", F.try_parse_json(value))
    syntax_ok = is_single_json_document(value) & starts_as_object(value) & F.col("_v").isNotNull()
    df = df.withColumn("entries", json_object_map(F.try_variant_get("_v", "$.data", "variant")))

    def entry_ok(e):
        has_all = [
            F.try_variant_get(e, f"$.{a}", "variant").isNotNull() for a in CURRENCY_ATTRIBUTES
        ]
        return json_object_map(e).isNotNull() & reduce(lambda a, b: a & b, has_all)

    bad_codes = F.transform(
        F.filter(F.map_entries("entries"), lambda e: ~F.coalesce(entry_ok(e["value"]), F.lit(False))),
        lambda e: e["key"],
    )
    df = df.withColumn("_syntax_ok", F.coalesce(syntax_ok, F.lit(False))).withColumn(
        "_bad_codes", bad_codes
    )
    accepted = (
        F.col("_syntax_ok") & F.col("entries").isNotNull() & (F.size("_bad_codes") == 0)
    )
    reason = (
        F.when(~F.col("_syntax_ok"), "value is not exactly one JSON object")
        .when(F.col("entries").isNull(), "data is missing or not an object")
        .when(
            F.size("_bad_codes") > 0,
            F.concat(
                F.lit("entries lacking an attribute: "),
                F.array_join(F.array_sort("_bad_codes"), ", "),
            ),
        )
    )
    return (
        df.withColumn("accepted", F.coalesce(accepted, F.lit(False)))
        .withColumn("reason", reason)
        .drop("_v", "_syntax_ok", "_bad_codes")
    )


def currency_rows(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One dimension row per entry of each accepted document."""
    keep = keep or []
    entries = classified.where("accepted").select(*keep, F.explode("entries").alias("k", "e"))
    cols = [F.col("k").alias("currency_code")]
    for field in CURRENCIES.fields[1:]:
        cols.append(
            F.try_variant_get("e", f"$.{field.name}", field.dataType.simpleString()).alias(
                field.name
            )
        )
    return entries.select(*cols, *keep)
