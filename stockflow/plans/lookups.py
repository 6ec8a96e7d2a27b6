"""Jobs for searches, lists, pick lists, order views and counts.

Search jobs take the term as a parameter; the defaults are the terms the
shop's screens are typically checked with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import inventory as inv
from stockflow.operators import listing, orders, search
from stockflow.sources.tables import SHOP_TABLES, Tables


def search_products(spark: SparkSession, data_dir: str, term: str = "　矿泉水 ") -> DataFrame:
    return search.search_products(Tables(spark, data_dir).products, term)


def search_customers(spark: SparkSession, data_dir: str, term: str = " 199-0 ") -> DataFrame:
    return search.search_customers(Tables(spark, data_dir).customers, term)


def search_suppliers(spark: SparkSession, data_dir: str, term: str = "EXAMPLE.NET") -> DataFrame:
    return search.search_suppliers(Tables(spark, data_dir).suppliers, term)


def search_orders(spark: SparkSession, data_dir: str, term: str = "007") -> DataFrame:
    t = Tables(spark, data_dir)
    return search.search_orders(listing.list_orders(t.sales_orders, t.customers), term)


def search_inventory(spark: SparkSession, data_dir: str, term: str = "不足") -> DataFrame:
    t = Tables(spark, data_dir)
    return search.search_inventory(inv.inventory_status(t.products, t.inventory), term)


def list_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.list_products(Tables(spark, data_dir).products)


def list_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.list_customers(Tables(spark, data_dir).customers)


def list_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.list_suppliers(Tables(spark, data_dir).suppliers)


def customer_picklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.customer_picklist(Tables(spark, data_dir).customers)


def product_picklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.product_picklist(Tables(spark, data_dir).products)


def list_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return listing.list_orders(t.sales_orders, t.customers)


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return listing.order_headers(t.sales_orders, t.customers)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return listing.order_lines(t.sales_order_items, t.products)


def order_lines_for_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every order named by a sales-order status change, each once."""
    t = Tables(spark, data_dir)
    keys = (t.status_changes.where(F.col("doc_type") == "sales_order")
            .select(F.col("doc_id").alias("order_id")))
    return listing.order_lines(t.sales_order_items, t.products, keys)


def product_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return listing.product_usage_counts(t.products, t.sales_order_items)


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return listing.customer_order_counts(t.customers, t.sales_orders)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return listing.row_counts({name: t[name] for name in SHOP_TABLES})


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.order_totals(t.sales_orders, t.sales_order_items)


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.order_total_mismatches(t.sales_orders, t.sales_order_items)


def receipt_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.receipt_total_mismatches(t.stock_in, t.stock_in_items)


def price_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.price_order_lines(t.sales_order_items, t.products)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    priced = orders.price_order_lines(t.sales_order_items, t.products)
    return orders.validate_orders(t.sales_orders, priced, t.customers).drop("created_at")


def stock_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.stock_shortfalls(t.sales_order_items, t.products, t.inventory)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return; the tests compare each job with it.
SEARCH_PRODUCTS_SQL = """
SELECT * FROM products WHERE lower(name) LIKE '%矿泉水%' OR lower(category) LIKE '%矿泉水%' ORDER BY id DESC
"""
SEARCH_CUSTOMERS_SQL = """
SELECT * FROM customers WHERE lower(name) LIKE '%199-0%' OR lower(phone) LIKE '%199-0%' ORDER BY id DESC
"""
SEARCH_SUPPLIERS_SQL = """
SELECT id, name, contact_person, phone, email, address, created_at FROM suppliers
WHERE lower(name) LIKE '%example.net%' OR lower(contact_person) LIKE '%example.net%'
   OR lower(phone) LIKE '%example.net%' OR lower(email) LIKE '%example.net%' OR lower(address) LIKE '%example.net%'
ORDER BY id DESC
"""
LIST_ORDERS_SQL = """
SELECT o.id, c.name AS customer_name, o.total_amount, o.discount, o.final_amount, o.payment_method, o.status,
       o.created_at
FROM sales_orders o JOIN customers c ON c.id = o.customer_id ORDER BY o.id DESC
"""
SEARCH_ORDERS_SQL = f"SELECT * FROM ({LIST_ORDERS_SQL}) o WHERE lower(customer_name) LIKE '%007%' OR id = 7 " \
                    "ORDER BY id DESC"
SEARCH_INVENTORY_SQL = """
SELECT * FROM (
  SELECT p.id AS product_id, p.name AS product_name, p.price, p.category, COALESCE(i.quantity, 0) AS current_stock,
         CASE WHEN COALESCE(i.quantity, 0) <= COALESCE(i.min_stock_level, 10) THEN '不足'
              WHEN COALESCE(i.quantity, 0) >= COALESCE(i.max_stock_level, 100) THEN '过多'
              ELSE '充足' END AS stock_status
  FROM products p LEFT JOIN inventory i ON i.product_id = p.id) s
WHERE lower(product_name) LIKE '%不足%' OR lower(category) LIKE '%不足%' OR stock_status LIKE '%不足%'
ORDER BY product_id
"""
LIST_PRODUCTS_SQL = "SELECT * FROM products ORDER BY id DESC"
LIST_CUSTOMERS_SQL = "SELECT * FROM customers ORDER BY id DESC"
LIST_SUPPLIERS_SQL = "SELECT id, name, contact_person, phone, email, address, created_at FROM suppliers ORDER BY id DESC"
ORDER_HEADERS_SQL = """
SELECT o.*, c.name AS customer_name, c.phone AS customer_phone
FROM sales_orders o JOIN customers c ON c.id = o.customer_id
"""
ORDER_LINES_SQL = """
SELECT i.*, p.name AS product_name FROM sales_order_items i JOIN products p ON p.id = i.product_id
"""
ORDER_LINES_FOR_ORDERS_SQL = """
SELECT i.*, p.name AS product_name FROM sales_order_items i JOIN products p ON p.id = i.product_id
WHERE i.order_id IN (SELECT doc_id FROM status_changes WHERE doc_type = 'sales_order')
"""
PRODUCT_USAGE_COUNTS_SQL = """
SELECT p.id AS product_id, (SELECT count(*) FROM sales_order_items i WHERE i.product_id = p.id) AS line_count
FROM products p
"""
CUSTOMER_ORDER_COUNTS_SQL = """
SELECT c.id AS customer_id, (SELECT count(*) FROM sales_orders o WHERE o.customer_id = c.id) AS order_count
FROM customers c
"""
ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("products", "customers", "suppliers", "inventory", "sales_orders", "sales_order_items", "stock_in",
              "stock_in_items", "stock_out", "stock_out_items", "status_changes", "stock_counts"))
ORDER_TOTALS_SQL = """
SELECT o.id AS order_id, count(i.id) AS line_count,
       CAST(COALESCE(sum(i.subtotal), 0) AS DECIMAL(20,2)) AS computed_total,
       CAST(COALESCE(sum(i.subtotal), 0) - COALESCE(any_value(o.discount), 0) AS DECIMAL(20,2)) AS computed_final
FROM sales_orders o LEFT JOIN sales_order_items i ON i.order_id = o.id GROUP BY o.id
"""
ORDER_TOTAL_MISMATCHES_SQL = f"""
SELECT o.id AS order_id, o.total_amount, t.computed_total,
       CAST(o.total_amount - t.computed_total AS DECIMAL(21,2)) AS difference,
       o.total_amount <> t.computed_total AS total_off,
       o.final_amount <> o.total_amount - COALESCE(o.discount, 0) AS final_off
FROM sales_orders o JOIN ({ORDER_TOTALS_SQL}) t ON t.order_id = o.id
WHERE o.total_amount <> t.computed_total OR o.final_amount <> o.total_amount - COALESCE(o.discount, 0)
"""
RECEIPT_TOTAL_MISMATCHES_SQL = """
SELECT s.id AS stock_in_id, s.total_amount, CAST(COALESCE(l.lt, 0) AS DECIMAL(20,2)) AS lines_total,
       COALESCE(l.bad, 0) AS bad_lines
FROM stock_in s LEFT JOIN (
  SELECT stock_in_id, sum(total_cost) AS lt, count(*) FILTER (WHERE total_cost <> cost_price * quantity) AS bad
  FROM stock_in_items GROUP BY stock_in_id) l ON l.stock_in_id = s.id
WHERE COALESCE(s.total_amount, 0) <> COALESCE(l.lt, 0) OR COALESCE(l.bad, 0) > 0
"""
PRICE_ORDER_LINES_SQL = """
SELECT i.id AS line_id, i.order_id, i.product_id, i.quantity, p.price,
       CAST(p.price * i.quantity AS DECIMAL(20,2)) AS subtotal
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY id) AS rk
      FROM sales_order_items WHERE quantity > 0) i
JOIN products p ON p.id = i.product_id
WHERE i.rk = 1
"""
VALIDATE_ORDERS_SQL = f"""
WITH t AS (SELECT order_id, CAST(sum(subtotal) AS DECIMAL(20,2)) AS total FROM ({PRICE_ORDER_LINES_SQL}) l
           GROUP BY order_id),
v AS (
  SELECT o.id AS order_id, COALESCE(o.payment_method, 'cash') AS payment_method, t.total AS total_amount,
         CAST(t.total - COALESCE(o.discount, 0) AS DECIMAL(20,2)) AS final_amount,
         CASE WHEN c.id IS NULL THEN 'no_customer'
              WHEN t.total IS NULL THEN 'no_lines'
              WHEN t.total - COALESCE(o.discount, 0) < 0 THEN 'negative_total'
              WHEN COALESCE(o.payment_method, 'cash') NOT IN ('cash', 'card', 'online') THEN 'bad_payment'
         END AS reason
  FROM sales_orders o LEFT JOIN t ON t.order_id = o.id LEFT JOIN customers c ON c.id = o.customer_id)
SELECT order_id, payment_method, total_amount, final_amount, reason IS NULL AS valid, reason FROM v
"""
STOCK_SHORTFALLS_SQL = """
SELECT i.id AS line_id, i.order_id, i.product_id, i.quantity AS needed, v.quantity AS available,
       CASE WHEN v.product_id IS NULL THEN p.name || ' - 库存信息不存在'
            ELSE p.name || ' - 需要: ' || i.quantity || ', 库存: ' || v.quantity END AS message
FROM sales_order_items i JOIN products p ON p.id = i.product_id
LEFT JOIN inventory v ON v.product_id = i.product_id
WHERE i.quantity > 0 AND (v.product_id IS NULL OR v.quantity < i.quantity)
"""
