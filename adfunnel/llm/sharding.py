"""Reproducible shuffle of a table into shards whose row counts differ by at most one.

Rows are numbered 0 to n-1 in an order that depends only on their keys. A Feistel permutation of
that range, with cycle walking, gives each row its place in the shuffled table; the place's
remainder by the number of shards is the shard and its quotient is the slot. Any row's shard and
slot can therefore be computed from its number alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 3


def number_rows(rows: DataFrame, keys: list[str], rows_per_block: int = 2000) -> DataFrame:
    """``rows`` with a column ``row``: 0 to n-1 without gaps, the same for the same keys however
    the table is partitioned.

    Keys are hashed into blocks of about ``rows_per_block`` rows, numbered within each block; only
    one count per block is summed up in order. Rows that repeat a key are numbered in turn.
    """
    blocks = math.ceil(rows.count() / rows_per_block) or 1
    block = F.pmod(F.xxhash64(*keys), F.lit(blocks))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(block.alias("_block")).count()
              .select("_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_block").orderBy(*keys)
    return (rows.withColumn("_block", block).join(starts, "_block")
            .withColumn("row", F.col("_start") + F.row_number().over(within) - 1)
            .drop("_block", "_start"))


def shuffled_place(row: Column, n_rows: int, seed: int = 0) -> Column:
    """Place of row number ``row`` in the shuffled order of ``n_rows`` rows: a permutation of
    0 to n_rows-1 fixed by ``seed``.

    The range is laid out as a grid of ``high`` by ``low`` cells, just large enough for it. Each
    round shifts one coordinate by a hash of the other, which permutes the cells; a place beyond
    the range is permuted again until it falls inside. Fewer than ``high`` cells lie outside, so a
    walk cannot be longer than that, and 64 steps do for any grid larger than 64 by 64.
    """
    high = math.isqrt(max(n_rows - 1, 0)) + 1
    low = math.ceil(n_rows / high) or 1

    def shift(value: Column, by: Column, round_: Column, side: int, size: int) -> Column:
        return F.pmod(value + F.pmod(F.xxhash64(by, round_, F.lit(seed), F.lit(side)), F.lit(size)),
                      F.lit(size))

    def mix(cell: Column, round_: Column) -> Column:
        x = shift(cell["x"], cell["y"], round_, 0, high)
        return F.struct(x.alias("x"), shift(cell["y"], x, round_, 1, low).alias("y"))

    def permute(place: Column) -> Column:
        start = F.struct(F.floor(place / low).cast("long").alias("x"),
                         F.pmod(place, F.lit(low)).cast("long").alias("y"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, mix,
                           lambda cell: cell["x"] * low + cell["y"])

    walk = F.sequence(F.lit(1), F.lit(min(high, 64)))
    return F.aggregate(walk, permute(row.cast("long")),
                       lambda place, _: F.when(place < n_rows, place).otherwise(permute(place)))


def assign_shards(rows: DataFrame, keys: list[str], n_shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards``-1) and ``slot`` (its place there, without gaps
    from 0). Columns of those names, or named ``row``, are replaced. NULL keys are keys like any
    other; an empty table stays empty."""
    rows = rows.drop("row", "shard", "slot")
    place = shuffled_place(F.col("row"), rows.count(), seed)
    return (number_rows(rows, keys).withColumn("_place", place)
            .withColumn("shard", (F.col("_place") % n_shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / n_shards).cast("long"))
            .drop("row", "_place"))
