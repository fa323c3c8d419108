"""Parsing of HTTP date headers and history date keys.

A rate envelope carries the HTTP ``Date`` header of the rate service, e.g.
``Tue, 19 Dec 2023 06:30:00 GMT``.  The rate date is the calendar day as
written: the zone is GMT or UTC, so no shift applies, and the weekday name is
not checked against the date (the service has been seen to send wrong ones).
Letter case and one- or two-digit day and time fields are accepted; the date
and time must exist (no 30 February, no hour 25).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Weekday, then day, month, year and time as written, then GMT or UTC.
HTTP_DATE_PATTERN = (
    r"(?i)^(?:mon|tue|wed|thu|fri|sat|sun), "
    r"(\d{1,2} [a-z]{3} \d{4} \d{1,2}:\d{1,2}:\d{1,2}) (?:gmt|utc)\z"
)
#: Parse pattern for the extracted day, month, year and time.
HTTP_DATE_BODY_FORMAT = "d MMM yyyy H:m:s"

#: History payload date keys: year, month and day, month and day unpadded or padded.
DATE_KEY_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def http_date_to_timestamp(header: Column | str) -> Column:
    """Date and time written in an HTTP date header, as a wall-clock timestamp.

    Returns null when the header does not match the accepted form or names a
    date or time that does not exist.
    """
    h = _col(header)
    body = F.regexp_extract(h, HTTP_DATE_PATTERN, 1)
    parsed = F.try_to_timestamp(body, F.lit(HTTP_DATE_BODY_FORMAT))
    return F.when(h.rlike(HTTP_DATE_PATTERN), parsed)


def http_date_to_date(header: Column | str) -> Column:
    """Calendar date written in an HTTP date header, or null if it does not parse."""
    return F.to_date(http_date_to_timestamp(header))


def parse_date_key(key: Column | str) -> Column:
    """Date named by a ``yyyy-M-d`` key, or null for any other text or an impossible date."""
    k = _col(key)
    return F.when(k.rlike(DATE_KEY_PATTERN), F.try_to_timestamp(k, F.lit("yyyy-M-d"))).cast(
        "date"
    )
