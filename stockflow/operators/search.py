"""The shop's searches: case-folded ``contains`` with % and _ wildcards.

A search is a filter over one scan; Catalyst prunes the scan to the needed
columns. A ``%term%`` match cannot use Parquet statistics, so every row
group is read, in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import search_condition, strip_white_space


def search_products(products: DataFrame, term: str | None) -> DataFrame:
    """Products whose name or category contains the term, newest id first."""
    return products.where(search_condition(term, ["name", "category"])).orderBy(F.col("id").desc())


def search_customers(customers: DataFrame, term: str | None) -> DataFrame:
    """Customers whose name or phone contains the term, newest id first."""
    return customers.where(search_condition(term, ["name", "phone"])).orderBy(F.col("id").desc())


def search_suppliers(suppliers: DataFrame, term: str | None) -> DataFrame:
    """Suppliers matching on any contact field; every column but ``updated_at``."""
    cols = ["name", "contact_person", "phone", "email", "address"]
    return (suppliers.where(search_condition(term, cols))
            .select("id", "name", "contact_person", "phone", "email", "address", "created_at")
            .orderBy(F.col("id").desc()))


def order_id_from_term(term: str | None) -> int | None:
    """The order id a term names: all ASCII digits with a non-zero value, else None."""
    t = strip_white_space(term) or ""
    if t and t.isascii() and t.isdigit():
        value = int(t)
        if 0 < value < 2 ** 63:
            return value
    return None


def search_orders(order_list: DataFrame, term: str | None) -> DataFrame:
    """Orders (as listed with customer names) matching by customer name or id.

    ``'007'`` finds order 7 as well as names containing 007; ``'0'`` searches
    names only.
    """
    cond = search_condition(term, ["customer_name"])
    oid = order_id_from_term(term)
    if oid is not None:
        cond = cond | (F.col("id") == F.lit(oid))
    return order_list.where(cond).orderBy(F.col("id").desc())


def search_inventory(status: DataFrame, term: str | None) -> DataFrame:
    """Stock-status rows whose name, category or status label contains the term."""
    return (status.where(search_condition(term, ["product_name", "category", "stock_status"]))
            .orderBy("product_id"))
