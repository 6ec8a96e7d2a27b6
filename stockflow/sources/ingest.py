"""Typed ingestion of the shop tables with quarantine and repeat removal."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.sources.tables import SHOP_TABLES, SPECS, read_table, table_path


def split_table(unique: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(kept rows, quarantined rows) of a table whose exact repeats are gone."""
    missing = None
    for c in SPECS[name].required:
        cond = F.col(c).isNull()
        missing = cond if missing is None else (missing | cond)
    kept = unique.where(~missing)
    quarantined = unique.where(missing).select(
        F.lit(name).alias("table_name"), F.lit("missing_required").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in unique.columns])).alias("row"))
    return kept, quarantined


def ingest_shop_tables(spark: SparkSession, source: str, target: str,
                       tables: tuple[str, ...] = SHOP_TABLES) -> DataFrame:
    """Read every table with its declared schema and write typed copies below ``target``.

    A missing column or a lossy type fails the job before anything is
    written. Kept rows go to ``target/<table>.parquet`` with values unchanged;
    quarantined rows go to ``target/quarantine.parquet`` with the table name
    and reason. Returns one row of counts per table, read back from the
    written files' metadata; ``rows_read = rows_written + rows_quarantined +
    repeats_dropped``.
    """
    frames = {name: read_table(spark, source, name) for name in tables}
    quarantine_path = table_path(target, "quarantine")
    counts = []
    for i, (name, df) in enumerate(frames.items()):
        # Repeats go with a distinct over all columns, a partial-then-final
        # aggregate: a heavily repeated row collapses inside each task.
        unique = df.distinct().persist(StorageLevel.DISK_ONLY)
        kept, quarantined = split_table(unique, name)
        kept.write.mode("errorifexists").parquet(table_path(target, name))
        quarantined.write.mode("append" if i else "errorifexists").parquet(quarantine_path)
        unique.unpersist()
        read = df.count()
        written = spark.read.schema(SPECS[name].schema).parquet(table_path(target, name)).count()
        counts.append((name, read, written))
    q = spark.read.parquet(quarantine_path).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    base = spark.createDataFrame([(n, r, w) for n, r, w in counts], "table_name string, rows_read bigint, rows_written bigint")
    out = base.join(q, "table_name", "left").withColumn(
        "rows_quarantined", F.coalesce(F.col("rows_quarantined"), F.lit(0)).cast("bigint"))
    return out.select("table_name", "rows_read", "rows_written", "rows_quarantined",
                      (F.col("rows_read") - F.col("rows_written") - F.col("rows_quarantined")).alias("repeats_dropped"))
