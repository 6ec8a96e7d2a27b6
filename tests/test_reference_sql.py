"""Each job equals its reference SQL run by DuckDB over the same tables."""

import os
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from stockflow.plans import lookups, masterdata, reports, stock_views
from stockflow.sources.tables import SHOP_TABLES

PAIRS = {
    "sync_product_stock": (stock_views.sync_product_stock, stock_views.SYNC_PRODUCT_STOCK_SQL),
    "insert_missing_inventory": (stock_views.insert_missing_inventory, stock_views.INSERT_MISSING_INVENTORY_SQL),
    "seed_inventory": (stock_views.seed_inventory, stock_views.SEED_INVENTORY_SQL),
    "search_products": (lookups.search_products, lookups.SEARCH_PRODUCTS_SQL),
    "search_customers": (lookups.search_customers, lookups.SEARCH_CUSTOMERS_SQL),
    "search_suppliers": (lookups.search_suppliers, lookups.SEARCH_SUPPLIERS_SQL),
    "search_orders": (lookups.search_orders, lookups.SEARCH_ORDERS_SQL),
    "search_inventory": (lookups.search_inventory, lookups.SEARCH_INVENTORY_SQL),
    "list_products": (lookups.list_products, lookups.LIST_PRODUCTS_SQL),
    "list_customers": (lookups.list_customers, lookups.LIST_CUSTOMERS_SQL),
    "list_suppliers": (lookups.list_suppliers, lookups.LIST_SUPPLIERS_SQL),
    "list_orders": (lookups.list_orders, lookups.LIST_ORDERS_SQL),
    "order_headers": (lookups.order_headers, lookups.ORDER_HEADERS_SQL),
    "order_lines": (lookups.order_lines, lookups.ORDER_LINES_SQL),
    "order_lines_for_orders": (lookups.order_lines_for_orders, lookups.ORDER_LINES_FOR_ORDERS_SQL),
    "product_usage_counts": (lookups.product_usage_counts, lookups.PRODUCT_USAGE_COUNTS_SQL),
    "customer_order_counts": (lookups.customer_order_counts, lookups.CUSTOMER_ORDER_COUNTS_SQL),
    "row_counts": (lookups.row_counts, lookups.ROW_COUNTS_SQL),
    "order_totals": (lookups.order_totals, lookups.ORDER_TOTALS_SQL),
    "order_total_mismatches": (lookups.order_total_mismatches, lookups.ORDER_TOTAL_MISMATCHES_SQL),
    "receipt_total_mismatches": (lookups.receipt_total_mismatches, lookups.RECEIPT_TOTAL_MISMATCHES_SQL),
    "price_order_lines": (lookups.price_order_lines, lookups.PRICE_ORDER_LINES_SQL),
    "validate_orders": (lookups.validate_orders, lookups.VALIDATE_ORDERS_SQL),
    "stock_shortfalls": (lookups.stock_shortfalls, lookups.STOCK_SHORTFALLS_SQL),
    "delete_customers": (masterdata.delete_customers, masterdata.DELETE_CUSTOMERS_SQL),
    "delete_suppliers": (masterdata.delete_suppliers, masterdata.DELETE_SUPPLIERS_SQL),
    "delete_products": (masterdata.delete_products, masterdata.DELETE_PRODUCTS_SQL),
    "delete_cancelled_receipts": (masterdata.delete_cancelled_receipts, masterdata.DELETE_CANCELLED_RECEIPTS_SQL),
    "price_labels": (masterdata.price_labels, masterdata.PRICE_LABELS_SQL),
    "orphan_rows": (masterdata.orphan_rows, masterdata.ORPHAN_ROWS_SQL),
    "products_bought_together": (reports.products_bought_together, reports.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "plan_purchases": (reports.plan_purchases, reports.PLAN_PURCHASES_SQL),
}


def _norm(v):
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01"))) if v.as_tuple().exponent < 0 else str(v)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    job, sql = PAIRS[name]
    df = job(spark, folder)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    con = _duck(folder)
    rel = con.sql(sql)
    expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert list(df.columns) == list(rel.columns)
    if "ORDER BY" in sql.upper().split(")")[-1]:
        assert got == expected
    else:
        assert sorted(got, key=repr) == sorted(expected, key=repr)
