"""Slowly changing currency history: merging snapshots one by one equals the batch build."""

import os

from pyspark.sql import functions as F

from fxlake.plans import payload_checks
from fxlake.sinks.tables import new_name


def test_merges_in_parts_equal_the_batch_history(spark, data_root, workdir):
    names = spark.read.parquet(os.path.join(data_root, "sf0.01", "name_payloads.parquet"))
    want = payload_checks.scd2_from_entries(*payload_checks.snapshot_entries(names))
    times = sorted(r.landed_at for r in names.select("landed_at").collect())
    table = new_name("history")
    for cut in (times[len(times) // 3], times[2 * len(times) // 3], times[-1]):
        payload_checks.merge_currency_history(names.where(F.col("landed_at") <= F.lit(cut)), table)
    files = spark.table(table).inputFiles()
    payload_checks.merge_currency_history(names, table)
    assert spark.table(table).inputFiles() == files
    got = payload_checks.read_currency_history(spark, table)
    rows = [sorted(map(str, df.select(*got.columns).collect())) for df in (got, want)]
    assert rows[0] == rows[1] and rows[0]


def test_versions_do_not_overlap(spark, odd_dir):
    scd = payload_checks.scd2_currency_details(spark, odd_dir)
    assert scd.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).count() == 0
    current = scd.where("is_current").groupBy("currency_code").count().where("count > 1")
    assert current.count() == 0
