"""Rows stored in order, each with its place: the base of ids and of long running balances.

One range-partitioned sort puts the rows in order. Its ranges are cut at sampled
values of all ordering columns together, so ties in the first column, rows without
a value and a single hot key are spread like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.session import StagedTables

# ``monotonically_increasing_id`` keeps the partition above this bit and the
# row's number within it below.
PARTITION_BIT = 33
# Rows of one chunk are 2 to this power.
CHUNK_BIT = 20


def store_in_order(df: DataFrame, order: list[str], place: str) -> DataFrame:
    """``df`` written in ascending ``order``, with ``place``, a number that rises along it.

    Places have gaps between partitions. They are stored and not computed again, so
    all later steps, and tasks repeated after the loss of an executor, see the same ones.
    """
    placed = df.orderBy(*order).withColumn(place, F.monotonically_increasing_id())
    return StagedTables(df.sparkSession, "ordered").write(placed)


def partition_of(place: str) -> Column:
    return F.shiftright(place, PARTITION_BIT)


def number_in_partition(place: str) -> Column:
    """The row's number within its partition, from 0."""
    return F.col(place).bitwiseAND(F.lit((1 << PARTITION_BIT) - 1))


def chunk_of(place: str, bits: int = CHUNK_BIT) -> Column:
    """Number of the row's chunk, which holds at most ``2 ** bits`` rows and never decreases along the order."""
    return F.shiftright(place, bits)
