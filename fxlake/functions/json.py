"""JSON checks built on Spark's JSON functions and the VARIANT type.

Raw payloads are parsed into VARIANT values (``try_parse_json``).  VARIANT
keeps the JSON type of every value, so a quoted rate or a ``null`` can be told
apart from a number, and a repeated key keeps its last value (with
``spark.sql.variant.allowDuplicateKeys`` enabled, see :mod:`fxlake.session`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: VARIANT scalar types that hold a JSON number.
NUMERIC_VARIANT_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_single_json_document(text: Column | str) -> Column:
    """True when the text holds exactly one JSON value and nothing else.

    ``try_parse_json`` stops after the first value and ignores what follows,
    so the text is also read as the element list of a JSON array: a lone value
    gives one element, and one more appended element must give two.
    """
    t = _col(text)
    one = F.json_array_length(F.concat(F.lit("["), t, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]")))
    return F.coalesce((one == 1) & (two == 2), F.lit(False))


def starts_as_object(text: Column | str) -> Column:
    """True when the first non-blank character of the text opens a JSON object."""
    return F.coalesce(_col(text).rlike(r"^\s*\{"), F.lit(False))


def json_object_map(variant: Column) -> Column:
    """A JSON object as ``MAP<STRING, VARIANT>``; null when the value is not an object."""
    return F.try_variant_get(variant, "$", "map<string,variant>")


#: A field type other than a number inside a ``schema_of_variant`` description.
NON_NUMERIC_FIELD_PATTERN = (
    r":\s*(STRING|BOOLEAN|VOID|BINARY|DATE|TIMESTAMP|TIMESTAMP_NTZ|UUID|VARIANT|ARRAY<|OBJECT<)"
)
#: The same, allowing nested objects (whose own fields are still checked).
NON_NUMERIC_LEAF_PATTERN = (
    r":\s*(STRING|BOOLEAN|VOID|BINARY|DATE|TIMESTAMP|TIMESTAMP_NTZ|UUID|VARIANT|ARRAY<)"
)
#: A field whose type is not text.
NON_TEXT_FIELD_PATTERN = r":\s*+(?!STRING[,>])"


#: A field name that Spark writes in backquotes because it is not a plain identifier.
QUOTED_FIELD_PATTERN = r"`(?:[^`]++|``)*+`"


def field_types(variant: Column) -> Column:
    """The type description of a JSON value, with quoted field names left out.

    Such names may hold any text, even text that reads like a type.
    """
    return F.regexp_replace(F.schema_of_variant(variant), QUOTED_FIELD_PATTERN, "_")


def only_numeric_values(variant: Column, nested: bool = False) -> Column:
    """True when every field of a JSON object is a number.

    With ``nested`` the object may hold objects, and every leaf must be a
    number.  Reads the one-line type description of the object instead of
    extracting each value, so the check is one pass over the object.
    """
    schema = field_types(variant)
    pattern = NON_NUMERIC_LEAF_PATTERN if nested else NON_NUMERIC_FIELD_PATTERN
    return F.coalesce(~schema.rlike(pattern), F.lit(False))


def only_text_values(variant: Column) -> Column:
    """True when a JSON object's fields are all strings."""
    schema = field_types(variant)
    return F.coalesce(schema.startswith("OBJECT<") & ~schema.rlike(NON_TEXT_FIELD_PATTERN), F.lit(False))


def is_numeric_variant(variant: Column) -> Column:
    """True when a VARIANT holds a JSON number (not null, text or boolean)."""
    return F.coalesce(F.schema_of_variant(variant).rlike(NUMERIC_VARIANT_PATTERN), F.lit(False))
