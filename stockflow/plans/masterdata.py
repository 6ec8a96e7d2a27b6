"""Jobs for catalogue, customer and supplier checks, clean-up and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import masterdata as md
from stockflow.sources.tables import SHOP_TABLES, Tables


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.validate_products(Tables(spark, data_dir).products)


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.validate_customers(Tables(spark, data_dir).customers)


def clean_customer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.clean_customer_fields(Tables(spark, data_dir).customers)


def price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.price_labels(Tables(spark, data_dir).products)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated product barcodes and customer phones."""
    t = Tables(spark, data_dir)
    return (md.unique_violations(t.products, "products", "barcode")
            .unionByName(md.unique_violations(t.customers, "customers", "phone")))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return md.orphan_rows({n: t[n] for n in SHOP_TABLES})


def delete_products(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Verdicts of deleting ``ids`` (default: every product, i.e. purge unreferenced ones)."""
    t = Tables(spark, data_dir)
    ids = t.products.select("id") if ids is None else ids
    verdicts, _, _ = md.delete_products({n: t[n] for n in SHOP_TABLES}, ids)
    return verdicts


def delete_customers(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    ids = t.customers.select("id") if ids is None else ids
    verdicts, _ = md.delete_customers(t.customers, t.sales_orders, ids)
    return verdicts


def delete_suppliers(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    ids = t.suppliers.select("id") if ids is None else ids
    verdicts, _ = md.delete_suppliers(t.suppliers, ids, t.stock_in)
    return verdicts


def delete_cancelled_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    report, _, _ = md.delete_cancelled_receipts(t.stock_in, t.stock_in_items)
    return report



def ingest_shop_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed copies of all twelve tables below ``target`` (default: a fresh work folder)."""
    from stockflow.session import new_work_dir
    from stockflow.sources.ingest import ingest_shop_tables as ingest

    return ingest(spark, data_dir, target or new_work_dir(spark, "ingest"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return; the tests compare each job with it.
DELETE_CUSTOMERS_SQL = """
SELECT c.id AS customer_id, NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.customer_id = c.id) AS deleted
FROM customers c
"""
DELETE_SUPPLIERS_SQL = """
SELECT s.id AS supplier_id, NOT EXISTS (SELECT 1 FROM stock_in r WHERE r.supplier_id = s.id) AS deleted
FROM suppliers s
"""
DELETE_PRODUCTS_SQL = """
SELECT product_id, blocked_by IS NULL AS deleted, blocked_by FROM (
  SELECT p.id AS product_id,
         CASE WHEN EXISTS (SELECT 1 FROM sales_order_items x WHERE x.product_id = p.id) THEN 'order_lines'
              WHEN EXISTS (SELECT 1 FROM stock_in_items x WHERE x.product_id = p.id) THEN 'receipt_lines'
              WHEN EXISTS (SELECT 1 FROM stock_out_items x WHERE x.product_id = p.id) THEN 'issue_lines'
              WHEN EXISTS (SELECT 1 FROM stock_counts x WHERE x.product_id = p.id) THEN 'stock_takes' END AS blocked_by
  FROM products p) d
"""
DELETE_CANCELLED_RECEIPTS_SQL = """
SELECT s.id AS stock_in_id, (SELECT count(*) FROM stock_in_items i WHERE i.stock_in_id = s.id) AS lines_deleted
FROM stock_in s WHERE s.status = 'cancelled'
"""
PRICE_LABELS_SQL = """
SELECT id, '¥' || CAST(price AS VARCHAR) AS price_text, '¥' || CAST(cost AS VARCHAR) AS cost_text,
       price AS parsed_price
FROM products
"""
ORPHAN_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'inventory' AS child_table, 'product_id' AS fk_column, product_id AS row_key, product_id AS fk_value
  FROM inventory WHERE product_id NOT IN (SELECT id FROM products)
  UNION ALL SELECT 'sales_order_items', 'product_id', id, product_id FROM sales_order_items
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
  UNION ALL SELECT 'stock_in_items', 'product_id', id, product_id FROM stock_in_items
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
  UNION ALL SELECT 'stock_out_items', 'product_id', id, product_id FROM stock_out_items
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
  UNION ALL SELECT 'stock_counts', 'product_id', seq, product_id FROM stock_counts
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
  UNION ALL SELECT 'sales_orders', 'customer_id', id, customer_id FROM sales_orders
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers)
  UNION ALL SELECT 'sales_order_items', 'order_id', id, order_id FROM sales_order_items
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM sales_orders)
  UNION ALL SELECT 'stock_in', 'supplier_id', id, supplier_id FROM stock_in
  WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM suppliers)
  UNION ALL SELECT 'stock_in_items', 'stock_in_id', id, stock_in_id FROM stock_in_items
  WHERE stock_in_id IS NOT NULL AND stock_in_id NOT IN (SELECT id FROM stock_in)
  UNION ALL SELECT 'stock_out_items', 'stock_out_id', id, stock_out_id FROM stock_out_items
  WHERE stock_out_id IS NOT NULL AND stock_out_id NOT IN (SELECT id FROM stock_out)
  UNION ALL SELECT 'status_changes', 'doc_id', seq, doc_id FROM status_changes s
  WHERE doc_id IS NOT NULL AND NOT (
    (doc_type = 'sales_order' AND doc_id IN (SELECT id FROM sales_orders))
    OR (doc_type = 'stock_in' AND doc_id IN (SELECT id FROM stock_in)))
) o
"""
