"""Previous row in order within a key, without gathering a key into one task.

``lag`` over a window partitioned by the key puts every row of a key in one
task; a key holding a large share of the rows (one currency quoted by every
envelope, one payload landed many times) would then be processed by a single
task.  Here rows are windowed per key *and bucket* (for example the day of a
timestamp), so a hot key is spread over its buckets.  The first row of each
bucket takes its predecessor from the last row of the nearest earlier bucket
of the same key, found from one summary row per (key, bucket); those summary
rows are few (a key has at most one per bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><value>`` columns: the values of the previous row of the same key.

    ``order`` must be unique within a key and ``bucket`` must not decrease
    along ``order`` (e.g. the date of the ordering timestamp).  Rows with no
    earlier row of their key get nulls.
    """
    df = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    lagged = df.withColumn("_first", F.row_number().over(in_bucket) == 1)
    for v in values:
        lagged = lagged.withColumn(f"_lag_{v}", F.lag(v).over(in_bucket))
    last = df.groupBy(*keys, "_bucket").agg(
        F.max(F.struct(*order, *[F.col(v).alias(f"_v_{v}") for v in values])).alias("_last")
    )
    last = last.withColumn(
        "_prev_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket"))
    ).select(*keys, "_bucket", "_prev_last")
    joined = lagged.join(last, [*keys, "_bucket"], "left")
    for v in values:
        joined = joined.withColumn(
            f"{prefix}{v}",
            F.when(F.col("_first"), F.col(f"_prev_last._v_{v}")).otherwise(F.col(f"_lag_{v}")),
        )
    return joined.drop("_bucket", "_first", "_prev_last", *[f"_lag_{v}" for v in values])
