"""Jobs over the stock-status views: classification, reports, preview, export
and inventory upkeep. Each job takes a session and the folder of shop tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import inventory as inv
from stockflow.sources.csv_export import export_inventory_csv
from stockflow.sources.tables import Tables

# Point in time stamped on rows that upkeep jobs create or change.
UPKEEP_AS_OF = "2026-01-01 00:00:00"


def as_of_literal(text: str = UPKEEP_AS_OF):
    return F.lit(text).cast("timestamp_ntz")


def inventory_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv.inventory_status(t.products, t.inventory)


def inventory_status_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv.inventory_status_fixed(t.products, t.inventory)


def inventory_status_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv.inventory_status_detailed(t.products, t.inventory)


def low_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products at or below their minimum stock level, by product id."""
    return inv.inventory_report(inventory_status(spark, data_dir), "low")


def excess_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products at or above their maximum (and above their minimum), by product id."""
    return inv.inventory_report(inventory_status(spark, data_dir), "high")


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-line text preview of the low-stock report with its total count."""
    return inv.report_preview(low_stock_report(spark, data_dir), 5)


def sync_product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv.sync_product_stock(t.products, t.inventory).select("id", "stock", "changed")


def seed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv.seed_inventory(t.products, t.inventory, as_of_literal(), only_if_empty=False)


def insert_missing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv.insert_missing_inventory(t.products, t.inventory, as_of_literal())


def export_inventory_report_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                kind: str = "low") -> DataFrame:
    """Write the ``kind`` report as a UTF-8 CSV with the Chinese header.

    ``out_dir`` defaults to a fresh folder below the checkpoint root. Returns
    the report rows; nothing is written when the report is empty.
    """
    from stockflow.session import new_work_dir

    report = inv.inventory_report(inventory_status(spark, data_dir), kind)
    export_inventory_csv(report, out_dir or new_work_dir(spark, "inventory-report"))
    return report


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the upkeep jobs above return; the tests compare each of them with it.
SYNC_PRODUCT_STOCK_SQL = """
SELECT p.id, CASE WHEN i.product_id IS NOT NULL THEN i.quantity ELSE p.stock END AS stock,
       (CASE WHEN i.product_id IS NOT NULL THEN i.quantity ELSE p.stock END) IS DISTINCT FROM p.stock AS changed
FROM products p LEFT JOIN inventory i ON i.product_id = p.id
"""
INSERT_MISSING_INVENTORY_SQL = """
SELECT product_id, quantity, min_stock_level, max_stock_level, last_updated FROM inventory
UNION ALL
SELECT p.id, COALESCE(p.stock, 0), 10, 100, TIMESTAMP '2026-01-01 00:00:00'
FROM products p WHERE p.id NOT IN (SELECT product_id FROM inventory)
"""
SEED_INVENTORY_SQL = """
SELECT COALESCE(p.id, i.product_id) AS product_id,
       CASE WHEN p.id IS NOT NULL THEN COALESCE(p.stock, 0) ELSE i.quantity END AS quantity,
       CASE WHEN p.id IS NOT NULL THEN 10 ELSE i.min_stock_level END AS min_stock_level,
       CASE WHEN p.id IS NOT NULL THEN 100 ELSE i.max_stock_level END AS max_stock_level,
       CASE WHEN p.id IS NOT NULL AND (i.product_id IS NULL OR i.quantity IS DISTINCT FROM COALESCE(p.stock, 0)
                 OR i.min_stock_level IS DISTINCT FROM 10 OR i.max_stock_level IS DISTINCT FROM 100)
            THEN TIMESTAMP '2026-01-01 00:00:00' ELSE i.last_updated END AS last_updated
FROM products p FULL OUTER JOIN inventory i ON i.product_id = p.id
"""
