"""Single steps: decoding round trip and table sink semantics."""

import json

from pyspark.sql import functions as F

from fxlake.plans import steps


def test_decode_encode_round_trip(spark, sf001):
    decoded = {r.envelope_id: (r.last_updated_at, dict(r.data) if r.data is not None else None)
               for r in steps.decode_payloads(spark, sf001).collect()}
    for r in steps.encode_payloads(spark, sf001).collect():
        doc = json.loads(r.value)
        assert (doc["meta"]["last_updated_at"] if doc["meta"] else None, doc["data"]) == decoded[r.envelope_id]


def test_sinks(spark, odd_dir):
    fx = spark.read.parquet(f"{odd_dir}/fx_rates.parquet")
    appended = steps.sink_append(spark, odd_dir)
    assert appended.count() == 2 * fx.count()
    replaced = steps.sink_replace(spark, odd_dir)
    keys = fx.where("currency_date IS NOT NULL AND exchange_rate IS NOT NULL").select(
        "base_currency", "foreign_currency", "currency_date").distinct().count()
    assert replaced.count() == keys


def test_derived_keys_are_padded(spark, odd_dir):
    rows = steps.derive_rate_key(spark, odd_dir)
    assert rows.where(~F.col("uuid").rlike(r"/\d{4}-\d{2}-\d{2}$")).count() == 0
