"""Weighted rendezvous hashing of record keys over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.tables import number_rows

#: Hash values are reduced to this many steps, which a double holds exactly.
STEPS = 2**52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key`` among shards of the given weights.

    Every shard draws a number from the key and its own index; the smallest
    ``-ln(u) / weight`` wins, so shards receive rows in proportion to their
    weights. Adding a shard moves only the rows that the new shard wins, and
    changing a weight moves only rows to or from that shard. Null keys count as
    one key. Weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    draws = []
    for shard, weight in enumerate(weights):
        u = (F.pmod(F.xxhash64(key, F.lit(shard)), F.lit(STEPS)) + 0.5) / float(STEPS)
        draws.append(F.struct((-F.log(u) / float(weight)).alias("cost"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(
    records: DataFrame, key: str, text: str, weights: Sequence[float], new_weight: float = 1.0
) -> DataFrame:
    """Place every record: key, UTF-8 ``size`` plus 1, ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    ``grown_shard`` is the shard after one more of weight ``new_weight`` joins.
    ``slot`` numbers the rows of a shard from 0 without gaps. A null text counts
    as empty; repeated rows each get a slot; other columns are ignored; an empty
    table gives an empty result.
    """
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    placed = records.select(
        F.col(key).alias("key"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), [*weights, new_weight]).alias("grown_shard"),
    )
    return number_rows(placed, ["shard"], ["key"], "slot", buckets=4096).withColumnRenamed("key", key)
