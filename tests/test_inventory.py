import glob
import os
import tempfile
from datetime import datetime
from decimal import Decimal

from stockflow.functions.labels import REPORT_HEADER
from stockflow.sources.csv_export import export_inventory_csv

# A small catalogue with its stock rows (limits 10 and 100 unless given).
PRODUCTS = [
    (1, "iPhone 14", Decimal("8999.00"), Decimal("7500.00"), 50, "手机", "B1", datetime(2024, 1, 1)),
    (2, "华为 Mate 50", Decimal("6999.00"), Decimal("5800.00"), 30, "手机", "B2", datetime(2024, 1, 1)),
    (10, "矿泉水D", Decimal("2.00"), Decimal("1.00"), 1000, "饮料", "B10", datetime(2024, 1, 1)),
    (11, "巧克力E", Decimal("15.00"), Decimal("8.00"), 200, "零食", None, datetime(2024, 1, 1)),
    (20, "edge -1", Decimal("1.00"), None, None, None, None, None),
    (21, "edge 0", Decimal("1.00"), None, None, None, None, None),
    (22, "edge 9", Decimal("1.00"), None, None, None, None, None),
    (23, "edge 10", Decimal("1.00"), None, None, None, None, None),
    (24, "edge 11", Decimal("1.00"), None, None, None, None, None),
    (25, "edge 99", Decimal("1.00"), None, None, None, None, None),
    (26, "edge 100", Decimal("1.00"), None, None, None, None, None),
    (27, "no stock row", Decimal("1.00"), None, None, None, None, None),
    (28, "min above max", Decimal("1.00"), None, None, None, None, None),
]
INVENTORY = [
    (1, 50, 10, 100), (2, 30, 10, 100), (10, 1000, 10, 100), (11, 200, None, None),
    (20, -1, 10, 100), (21, 0, 10, 100), (22, 9, 10, 100), (23, 10, 10, 100), (24, 11, 10, 100),
    (25, 99, 10, 100), (26, 100, 10, 100), (28, 50, 60, 40), (999, 5, 10, 100),
]


def _tables(spark):
    p = spark.createDataFrame(PRODUCTS, "id long, name string, price decimal(10,2), cost decimal(10,2), "
                                        "stock long, category string, barcode string, created_at timestamp_ntz")
    i = spark.createDataFrame([(*r, datetime(2024, 5, 1)) for r in INVENTORY],
                              "product_id long, quantity long, min_stock_level long, max_stock_level long, "
                              "last_updated timestamp_ntz")
    return p, i


def test_csv_export_quotes_and_empty(spark):
    rows = [(1, 'a,b', Decimal("1.50"), None, 3, "不足"), (2, 'say "hi"', Decimal("2.00"), "x", 0, "不足"),
            (3, "two\nlines", Decimal("-1.00"), "y", -2, "不足")]
    report = spark.createDataFrame(rows, "product_id long, product_name string, price decimal(10,2), "
                                         "category string, current_stock long, stock_status string")
    out = os.path.join(tempfile.mkdtemp(prefix="stockflow-csv-"), "report")
    assert export_inventory_csv(report, out)
    text = open(glob.glob(f"{out}/part-*.csv")[0], encoding="utf-8").read()
    assert text.splitlines()[0] == ",".join(REPORT_HEADER)
    assert '1,"a,b",1.50,,3,不足\n' in text
    assert '2,"say ""hi""",2.00,x,0,不足\n' in text
    assert '3,"two\nlines",-1.00,y,-2,不足\n' in text
    empty = os.path.join(tempfile.mkdtemp(prefix="stockflow-csv-"), "none")
    assert not export_inventory_csv(report.where("product_id < 0"), empty)
    assert not os.path.exists(empty)


def test_csv_export_writes_in_parallel(spark):
    report = spark.range(1000).selectExpr("id as product_id", "'x' as product_name", "1.00 as price", "'y' as category", "3L as current_stock", "'不足' as stock_status")
    out = os.path.join(tempfile.mkdtemp(prefix="stockflow-csv-"), "report")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert export_inventory_csv(report, out)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = [open(x, encoding="utf-8").read().splitlines() for x in sorted(glob.glob(f"{out}/part-*.csv"))]
    assert len(parts) > 1 and all(x[0] == ",".join(REPORT_HEADER) for x in parts)
    assert [int(line.split(",")[0]) for x in parts for line in x[1:]] == list(range(1000))
