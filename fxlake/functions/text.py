"""Text cleaning of raw payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters deleted by scrubbing: Unicode categories C (controls, format,
#: unassigned, private use, surrogates) and Z (separators), except the space.
NONPRINTABLE_PATTERN = r"[\p{C}\p{Z}&&[^ ]]"

#: Empty text or text made only of white space (Unicode-aware).
BLANK_PATTERN = r"(?U)^\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scrub_nonprintable(text: Column | str) -> Column:
    """Delete non-printable characters; the result is a single line.

    Byte-order marks, NUL, tabs, CR, LF, no-break and zero-width spaces go;
    plain spaces, currency signs and the two-character text ``\\n`` stay.
    """
    return F.regexp_replace(_col(text), NONPRINTABLE_PATTERN, "")


def is_blank(text: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    t = _col(text)
    return t.isNull() | t.rlike(BLANK_PATTERN)
