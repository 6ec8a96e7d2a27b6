"""Lists, pick lists, order views and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.lookup import busy_keys, join_busy
from stockflow.functions.money import format_money
from stockflow.functions.text import fold_key
from stockflow.sources.tables import SPECS


def list_products(products: DataFrame) -> DataFrame:
    return products.select(*SPECS["products"].columns).orderBy(F.col("id").desc())


def list_customers(customers: DataFrame) -> DataFrame:
    return customers.select(*SPECS["customers"].columns).orderBy(F.col("id").desc())


def list_suppliers(suppliers: DataFrame) -> DataFrame:
    cols = [c for c in SPECS["suppliers"].columns if c != "updated_at"]
    return suppliers.select(*cols).orderBy(F.col("id").desc())


def customer_picklist(customers: DataFrame) -> DataFrame:
    """``(id, name, 'name (id)')`` ordered by name ignoring case and accents, then id."""
    label = F.concat(F.col("name"), F.lit(" ("), F.col("id").cast("string"), F.lit(")"))
    return (customers.select("id", "name", label.alias("label"))
            .orderBy(fold_key(F.col("name")), F.col("id")))


def product_picklist(products: DataFrame) -> DataFrame:
    """``(id, name, price, 'name - ¥price (id)')`` ordered by folded name, then id."""
    label = F.concat(F.col("name"), F.lit(" - "), format_money(F.col("price")),
                     F.lit(" ("), F.col("id").cast("string"), F.lit(")"))
    return (products.select("id", "name", "price", label.alias("label"))
            .orderBy(fold_key(F.col("name")), F.col("id")))


def list_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with their customer's name; orders without a known customer drop out."""
    c = customers.select(F.col("id").alias("_cid"), F.col("name").alias("customer_name"))
    return (orders.join(c, orders["customer_id"] == c["_cid"], "inner")
            .select("id", "customer_name", "total_amount", "discount", "final_amount",
                    "payment_method", "status", "created_at")
            .orderBy(F.col("id").desc()))


def order_headers(orders: DataFrame, customers: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every order column plus customer name and phone (inner join).

    ``ids`` (a one-column DataFrame ``id``) narrows the orders by a semi join.
    """
    if ids is not None:
        orders = orders.join(ids.select("id").distinct(), "id", "left_semi")
    c = customers.select(F.col("id").alias("_cid"), F.col("name").alias("customer_name"),
                         F.col("phone").alias("customer_phone"))
    return (orders.join(c, orders["customer_id"] == c["_cid"], "inner")
            .select(*SPECS["sales_orders"].columns, "customer_name", "customer_phone"))


def order_lines(items: DataFrame, products: DataFrame, order_ids: DataFrame | None = None) -> DataFrame:
    """Order lines with the current product name; the price is the stored one.

    ``order_ids`` (a one-column DataFrame ``order_id``) narrows the lines by a
    semi join, so a key named many times still gives its lines once.
    """
    if order_ids is not None:
        items = items.join(order_ids.select("order_id"), "order_id", "left_semi")
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (join_busy(items, p, "product_id", "id", busy=busy_keys(items, "product_id", "id"))
            .select(*SPECS["sales_order_items"].columns, "product_name"))


def product_usage_counts(products: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines per product, zero included; lines of unknown products are ignored.

    Counting is a partial-then-final aggregate, so a hot product collapses to
    one row per task before the shuffle.
    """
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
    return (products.select(F.col("id").alias("product_id"))
            .join(counts, "product_id", "left")
            .select("product_id", F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count")))


def customer_order_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders of any status per customer, zero included."""
    counts = (orders.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count")))
    return (customers.select(F.col("id").alias("customer_id"))
            .join(counts, "customer_id", "left")
            .select("customer_id", F.coalesce(F.col("order_count"), F.lit(0)).alias("order_count")))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table; each count is a partial and final aggregate."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
