"""Archiving, merging, refusing and ordering against plain-Python models of the same tables."""

import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockflow.functions.text import WHITE_SPACE
from stockflow.operators.references import delete_rows
from stockflow.plans.reports import audit_table_rules, plan_purchases
from stockflow.sources.tables import SHOP_TABLES, read_table

LINES = {"sales_orders": ("sales_order_items", "order_id"), "stock_in": ("stock_in_items", "stock_in_id"),
         "stock_out": ("stock_out_items", "stock_out_id")}


def fold(text):
    return None if text is None else "".join(c for c in unicodedata.normalize("NFD", text.strip(WHITE_SPACE).casefold()) if not unicodedata.combining(c))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, {name: read_table(spark, folder, name).collect() for name in SHOP_TABLES}


def rows_of(spark, folder, name):
    return Counter(map(tuple, read_table(spark, folder, name).collect()))


def test_deleted_ids_are_not_broadcast(spark):
    tables = {"sales_orders": spark.createDataFrame([(1, 1), (2, 1)], "id bigint, customer_id bigint"),
              "sales_order_items": spark.createDataFrame([(1, 1, 1), (2, 2, 1)], "id bigint, order_id bigint, product_id bigint")}
    _, left, gone = delete_rows(tables, {"sales_orders": F.col("id") == 1})
    for rows, expected in ((left, 2), (gone, 1)):
        assert "BroadcastHashJoin" not in rows["sales_order_items"]._jdf.queryExecution().executedPlan().toString()
        assert [r.id for r in rows["sales_order_items"].collect()] == [expected]
