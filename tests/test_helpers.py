"""Input spreading."""

from fxlake.sources.tables import spread_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_spread_rows_only_when_needed(spark):
    target = spark.sparkContext.defaultParallelism
    one = spark.range(0, 100, numPartitions=1)
    assert spread_rows(one).rdd.getNumPartitions() == target
    many = spark.range(0, 100, numPartitions=target + 3)
    spread = spread_rows(many)
    assert spread.rdd.getNumPartitions() == target + 3
    assert "Exchange" not in _plan(spread)
