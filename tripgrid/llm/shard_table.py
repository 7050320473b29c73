"""Placing rows on shards through a lookup table filled by permutations.

Every shard has its own order of preference over the slots of a table whose
size is prime.  The shards take turns, each claiming the first free slot of
its order, until the table is full.  A row's key hashes to a slot and the slot
names the shard: constant time per row, shares that differ by at most one slot,
and few rows that move when a shard joins or leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number of every slot; ``size`` is a prime above the number of shards."""
    if not 0 < len(shards) < size or len(set(shards)) != len(shards):
        raise ValueError("need distinct shard names, at least one and fewer than the slots")
    if any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"{size} is not a prime number")
    at = [xxhash.xxh64_intdigest(name, 1) % size for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (size - 1) + 1 for name in shards]
    table, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place_on_shards(rows: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """(key, slot, shard) for every row.

    Equal keys share a shard, so use a key with many values, such as a document
    id; null keys count as one more value.  The broadcast table has ``size``
    rows whatever the data.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(fill_table(shards, size))], "slot bigint, shard string"
    )
    slots = rows.select(F.col(key), F.pmod(F.xxhash64(F.col(key)), F.lit(size)).alias("slot"))
    return slots.join(F.broadcast(table), "slot").select(key, "slot", "shard")


def write_shards(rows: DataFrame, key: str, shards: Sequence[str], path: str) -> None:
    """Write the rows as one folder ``shard=NAME`` per shard, in files of a size that Spark balances."""
    if "shard" in rows.columns:
        raise ValueError("the rows already have a column named shard")
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(fill_table(shards))], "_slot bigint, shard string"
    )
    placed = rows.withColumn("_slot", F.pmod(F.xxhash64(F.col(key)), F.lit(TABLE_SIZE))).join(F.broadcast(table), "_slot").drop("_slot")
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
