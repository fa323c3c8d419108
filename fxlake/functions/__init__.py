"""Column expressions shared by the loaders and reports (JVM-side, no UDFs)."""

from fxlake.functions.dates import http_date_to_date, parse_date_key
from fxlake.functions.json import (
    is_numeric_variant,
    is_single_json_document,
    json_object_map,
)
from fxlake.functions.rounding import round_half_even_exact
from fxlake.functions.text import is_blank, scrub_nonprintable

__all__ = [
    "http_date_to_date",
    "parse_date_key",
    "is_numeric_variant",
    "is_single_json_document",
    "json_object_map",
    "round_half_even_exact",
    "is_blank",
    "scrub_nonprintable",
]
