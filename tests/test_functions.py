import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from fxlake.functions import (
    http_date_to_date,
    is_single_json_document,
    parse_date_key,
    round_half_even_exact,
    scrub_nonprintable,
)


def test_rounding_cases(spark):
    values = [1.23456789, 0.0000005, 0.0000025, 0.0000035, 0.0078125, 1234567.1234565, -0.0000001]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_half_even_exact("x").alias("y")).collect()]
    assert got == [round(v, 6) for v in values]
    assert got[:5] == [1.234568, 0.0, 0.000003, 0.000003, 0.007812]


def test_rounding_null_and_infinity(spark):
    df = spark.createDataFrame([(None,), (float("inf"),)], "x double")
    got = [r.y for r in df.select(round_half_even_exact("x").alias("y")).collect()]
    assert got == [None, float("inf")]


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=2**31))
def test_rounding_matches_python(spark, seed):
    rng = random.Random(seed)
    values = [rng.uniform(0, 1000) for _ in range(200)]
    values += [round(rng.uniform(0, 10), 6) + 5e-7 for _ in range(200)]
    values += [rng.uniform(0, 1) * 10 ** rng.randint(-9, 12) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_half_even_exact("x").alias("y")).collect()]
    assert got == [round(v, 6) for v in values]


def test_http_dates(spark):
    cases = [
        ("Mon, 18 Dec 2023 23:59:59 GMT", dt.date(2023, 12, 18)),
        ("mon, 4 dec 2023 1:2:3 gmt", dt.date(2023, 12, 4)),
        ("Fri, 01 Jan 2023 12:00:00 UTC", dt.date(2023, 1, 1)),  # weekday is wrong on purpose
        ("2023-12-18T10:00:00Z", None),
        ("Mon, 18 Dec 2023 10:00:00 +0530", None),
        ("Thu, 30 Feb 2023 10:00:00 GMT", None),
        ("Mon, 18 Dec 2023 25:00:00 GMT", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "h string, want date")
    for r in df.select("want", http_date_to_date("h").alias("got")).collect():
        assert r.got == r.want


def test_http_dates_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("Mon, 18 Dec 2023 23:59:59 GMT",)], "h string")
        assert df.select(http_date_to_date("h")).first()[0] == dt.date(2023, 12, 18)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_date_keys(spark):
    cases = [("2019-1-5", dt.date(2019, 1, 5)), ("2019-01-05", dt.date(2019, 1, 5)),
             ("2019", None), ("2019-01-01 junk", None), ("2019-02-30", None)]
    df = spark.createDataFrame(cases, "k string, want date")
    for r in df.select("want", parse_date_key("k").alias("got")).collect():
        assert r.got == r.want


def test_scrub(spark):
    raw = "\ufeff{\r\n\t\"a\":\u00a0\u200b 1,\x00 \"s\": \"\u20b9 \\n\"}"
    df = spark.createDataFrame([(raw,)], "v string")
    out = df.select(scrub_nonprintable("v")).first()[0]
    assert out == "{\"a\": 1, \"s\": \"\u20b9 \\n\"}"
    assert "\n" not in out
    again = spark.createDataFrame([(out,)], "v string").select(scrub_nonprintable("v")).first()[0]
    assert again == out


def test_scrub_against_isprintable(spark):
    chars = [chr(c) for c in range(0, 0x3000) if not 0xD800 <= c <= 0xDFFF]
    text = "".join(chars)
    out = spark.createDataFrame([(text,)], "v string").select(scrub_nonprintable("v")).first()[0]
    expected = "".join(ch for ch in text if ch.isprintable())
    # The JVM never keeps a character Python deletes; it may delete characters
    # assigned in a newer Unicode version than its own tables.
    assert set(out) <= set(expected)
    # Below U+0600 (Latin to Hebrew) both use the same assignments.
    assert [c for c in out if ord(c) < 0x600] == [c for c in expected if ord(c) < 0x600]


def test_single_json_document(spark):
    cases = [('{"a":1}', True), ('{"a":1} {"b":2}', False), ('{"a":1}{"a":2}', False),
             ('{"a":1}]', False), ('{"a":1} x', False), ('{"a":', False), ('[1]', True),
             ('  {"a":1}  ', True), ('{"a":1},{"b":2}', False)]
    df = spark.createDataFrame(cases, "v string, want boolean")
    for r in df.select("want", is_single_json_document("v").alias("got")).collect():
        assert r.got == r.want, r
