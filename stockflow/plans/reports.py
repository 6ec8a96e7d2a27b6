"""Report jobs over a folder of shop tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import ledger as lg
from stockflow.operators import reports
from stockflow.operators.rules import table_breaches
from stockflow.plans.ledger import movements_of
from stockflow.session import StagedTables
from stockflow.sources.tables import SPECS, Tables


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.monthly_sales(t.sales_orders, t.sales_order_items, t.products).select(
        "month", "category", "orders", "units", "revenue", "cost", "margin")


def monthly_stock_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    posted, _ = lg.post_movements(movements_of(t, known_only=False), t.inventory, t.products)
    return reports.monthly_statement(posted)


def value_closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    moves = movements_of(t)
    closing = lg.close_movements(moves, t.inventory)
    # Receipts are always posted, so their movements are the layers.
    return reports.value_stock(closing, moves.where("kind = 'receipt'"), t.stock_in_items, t.products)


def measure_stockouts(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2026-01-01") -> DataFrame:
    """Stock-outs per product from midnight of ``start`` up to midnight of ``end``."""
    t = Tables(spark, data_dir)
    posted, _ = lg.post_movements(movements_of(t, known_only=False), t.inventory, t.products)
    # Stored once without the texts, since several steps read it.
    posted = StagedTables(spark, "posted").write(posted.select(
        "kind", "product_id", *lg.LEDGER_ORDER, "delta", "before_quantity", "after_quantity"))
    return reports.stockouts(posted, t.inventory, start, end)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.retention(t.sales_orders, t.customers)


def plan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.plan_purchases(t.products, t.inventory, t.suppliers, t.stock_in, t.stock_in_items)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.bought_together(t.sales_orders, t.sales_order_items)


def print_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.order_sheets(t.sales_orders, t.sales_order_items, t.customers, t.products)


def audit_table_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every breach of the declared column rules, over all tables that have some."""
    t = Tables(spark, data_dir)
    return reduce(DataFrame.unionByName, [table_breaches(t[name], spec) for name, spec in SPECS.items() if spec.has_rules])


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return; the tests compare each job with it.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM sales_order_items i JOIN sales_orders o ON o.id = i.order_id
           WHERE i.quantity > 0 AND o.status IS DISTINCT FROM 'cancelled'),
n AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together,
       any_value(p.baskets) AS baskets_a, any_value(q.baskets) AS baskets_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b)
         / (CAST(any_value(p.baskets) AS DOUBLE) * any_value(q.baskets)) AS lift
FROM b x JOIN b y ON y.order_id = x.order_id AND x.product_id < y.product_id
JOIN n p ON p.product_id = x.product_id JOIN n q ON q.product_id = y.product_id
GROUP BY x.product_id, y.product_id
"""
PLAN_PURCHASES_SQL = """
WITH s AS (
  SELECT l.product_id, r.supplier_id, l.cost_price,
         row_number() OVER (PARTITION BY l.product_id ORDER BY r.created_at DESC NULLS LAST, r.id DESC, l.id DESC) AS rk
  FROM stock_in_items l JOIN stock_in r ON r.id = l.stock_in_id JOIN suppliers u ON u.id = r.supplier_id
  WHERE l.quantity > 0 AND r.status = 'completed'),
w AS (
  SELECT p.id AS product_id, s.supplier_id, COALESCE(i.max_stock_level, 100) - COALESCE(i.quantity, 0) AS order_quantity,
         CASE WHEN s.product_id IS NULL THEN p.cost ELSE s.cost_price END AS unit_cost
  FROM products p LEFT JOIN inventory i ON i.product_id = p.id LEFT JOIN s ON s.product_id = p.id AND s.rk = 1
  WHERE COALESCE(i.quantity, 0) <= COALESCE(i.min_stock_level, 10))
SELECT *, CAST(order_quantity * unit_cost AS DECIMAL(38,2)) AS line_cost FROM w WHERE order_quantity > 0
"""
