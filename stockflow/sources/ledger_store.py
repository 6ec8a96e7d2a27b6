"""A stock ledger kept on disk, extended month by month.

Below one folder lie ``ledger``, with a partition for each month, ``stock``, with one
snapshot of stock for each posting, and ``rejected``. New movements start from the newest
snapshot and are appended as new files, so earlier months are neither read nor changed,
and readers with a time range open the partitions of its months only.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import ledger as lg
from stockflow.session import StagedTables

LEDGER = """kind string, event_id bigint, line_id bigint, product_id bigint, change_type string, quantity bigint,
    quantity_change bigint, before_quantity bigint, after_quantity bigint, created_at timestamp_ntz,
    reference_type string, reference_id bigint, notes string, posting int, month string"""
STOCK = """product_id bigint, quantity bigint, min_stock_level bigint, max_stock_level bigint,
    last_updated timestamp_ntz, posting int"""
# Partition of rows without a time; it sorts before all months.
NO_MONTH = "0000-00"


def _month(at: Column) -> Column:
    return F.coalesce(F.date_format(at, "yyyy-MM"), F.lit(NO_MONTH))


class LedgerStore:
    """The stored ledger below ``location``. One writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def _exists(self, name: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def _read(self, name: str, schema: str) -> DataFrame:
        if not self._exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}")

    def postings(self) -> list[int]:
        """Numbers of the batches posted so far. A batch counts once its stock is stored, which happens last."""
        return sorted(r[0] for r in self._read("stock", STOCK).select("posting").distinct().collect())

    def _ledger(self) -> DataFrame:
        return self._read("ledger", LEDGER).where(F.col("posting").isin(self.postings()))

    def stock(self) -> DataFrame:
        """Stock per product after the newest posting, in the shape of the inventory table."""
        return self._read("stock", STOCK).where(F.col("posting") == max(self.postings(), default=0)).drop("posting")

    def rows(self, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
        """Posted rows from ``start`` on and before ``end``; rows without a time only if ``start`` is None.

        Months outside the range are skipped without being opened.
        """
        rows = self._ledger()
        if start is not None:
            rows = rows.where((F.col("month") >= f"{start:%Y-%m}") & (F.col("created_at") >= F.lit(start).cast("timestamp_ntz")))
        if end is not None:
            early = (F.col("month") <= f"{end:%Y-%m}") & (F.col("created_at") < F.lit(end).cast("timestamp_ntz"))
            rows = rows.where(early | (F.col("month") == NO_MONTH))
        return rows.drop("month", "posting")

    def post(self, movements: DataFrame, opening: DataFrame | None = None) -> int:
        """Post movements that are later than all stored ones; returns the number of the posting.

        The first posting needs ``opening``, the inventory table. Movements of products
        without a stock row are kept below ``rejected`` with their reason. Rows left by a
        posting that broke off are never read, and its number isn't used again.
        """
        if (opening is None) != bool(self.postings()):
            raise ValueError("the first posting needs the opening stock, later ones start from the stored stock")
        stock = self.stock() if opening is None else opening
        last = max(self._read(name, schema).agg(F.max("posting")).first()[0] or 0 for name, schema in (("ledger", LEDGER), ("stock", STOCK)))
        number = F.lit(last + 1)
        staged = StagedTables(self.spark, "posting")
        posted, rejected = lg.split_posted(staged.write(lg.balance_movements(movements, stock)))
        rows = lg.ledger_rows(posted)
        months = rows.withColumns({"posting": number, "month": _month(F.col("created_at"))})
        # A busy month is written by many tasks, but none writes to many months.
        months.repartition("month", F.pmod(F.xxhash64("product_id"), F.lit(16))).write.mode("append").partitionBy("month").parquet(f"{self.location}/ledger")
        rejected.withColumn("posting", number).write.mode("append").parquet(f"{self.location}/rejected")
        closing = lg.close_inventory(rows, stock).withColumn("posting", number)
        closing.write.mode("append").partitionBy("posting").parquet(f"{self.location}/stock")
        staged.drop_all_but(0)
        return last + 1

    def newest(self, limit: int = 1000) -> DataFrame:
        """At least the ``limit`` newest rows, from as few months as hold them."""
        rows = self._ledger()
        counts = rows.groupBy("month").count().orderBy(F.desc("month")).collect()
        found, first = 0, NO_MONTH
        for row in counts:
            found, first = found + row["count"], row["month"]
            if found >= limit:
                break
        return rows.where(F.col("month") >= first).drop("month", "posting")
