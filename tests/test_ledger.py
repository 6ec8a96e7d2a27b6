from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from stockflow.operators import ledger as lg
from stockflow.operators.status import process_status_changes
from stockflow.sources.tables import Tables, read_table, write_table

T0 = datetime(2024, 3, 1, 9, 0, 0)


def _orders(spark, rows):
    return spark.createDataFrame(rows, "id long, customer_id long, total_amount decimal(10,2), discount decimal(10,2), "
                                       "final_amount decimal(10,2), payment_method string, status string, "
                                       "created_at timestamp_ntz")


def _receipts(spark, rows):
    return spark.createDataFrame(rows, "id long, supplier_id long, reference_no string, total_amount decimal(10,2), "
                                       "notes string, status string, created_at timestamp_ntz, "
                                       "completed_at timestamp_ntz")


def _changes(spark, rows):
    return spark.createDataFrame(rows, "seq long, doc_type string, doc_id long, status string, "
                                       "created_at timestamp_ntz")


def test_status_changes_rules(spark):
    zero = Decimal("0.00")
    orders = _orders(spark, [(1, 1, zero, zero, zero, "cash", "completed", T0),
                             (2, 1, zero, zero, zero, "cash", "pending", T0)])
    receipts = _receipts(spark, [(7, 1, "R", zero, None, "pending", T0, None)])

    def h(n):
        return T0 + timedelta(hours=n)

    changes = _changes(spark, [
        (1, "sales_order", 1, "cancelled", h(1)),
        (2, "sales_order", 1, "cancelled", h(2)),       # cancel twice
        (3, "sales_order", 1, "completed", h(3)),       # after cancellation
        (4, "sales_order", 2, "  PENDING　", h(1)),  # padded upper case, same status
        (5, "sales_order", 2, "shipped", h(2)),         # unknown value
        (6, "sales_order", 99, "cancelled", h(2)),      # unknown order
        (7, "stock_in", 7, "completed", h(1)),
        (8, "stock_in", 7, "pending", h(2)),
        (9, "stock_in", 7, "completed", h(3)),          # completed again posts again
        (10, "stock_in", 7, "x", h(4)), (10, "stock_in", 7, "y", h(4)),  # seq shared by distinct rows
        (11, "invoice", 7, "completed", h(5)),
        (1, "sales_order", 1, "cancelled", h(1)),       # exact repeat counts once
    ])
    got = {(r.seq, r.raw_status): (r.accepted, r.reason, r.posts_stock)
           for r in process_status_changes(changes, orders, receipts).collect()}
    assert len(got) == 12
    assert got[(1, "cancelled")] == (True, None, True)
    assert got[(2, "cancelled")] == (False, "order_cancelled", False)
    assert got[(3, "completed")] == (False, "order_cancelled", False)
    assert got[(4, "  PENDING　")] == (False, "no_change", False)
    assert got[(5, "shipped")] == (False, "bad_status", False)
    assert got[(6, "cancelled")] == (False, "unknown_document", False)
    assert got[(7, "completed")] == (True, None, True)
    assert got[(8, "pending")] == (True, None, False)
    assert got[(9, "completed")] == (True, None, True)
    assert got[(10, "x")][1] == "duplicate_seq" and got[(10, "y")][1] == "duplicate_seq"
    assert got[(11, "completed")][1] == "unknown_document"


def test_post_movements_rules(spark):
    mv = spark.createDataFrame([
        ("sale", 1, 1, 5, -3, None, T0),
        ("stock_take", 2, 0, 5, None, 20, T0 + timedelta(days=1)),
        ("receipt", 3, 1, 5, 5, None, T0 + timedelta(days=2)),
        ("issue", 4, 1, 5, -40, None, T0 + timedelta(days=3)),   # may go below zero
        ("sale", 5, 1, 6, -1, None, T0),                         # no stock row yet: rejected
        ("receipt", 6, 1, 6, 4, None, T0 + timedelta(days=1)),   # opens the row at 0
        ("sale", 7, 1, 6, -1, None, T0 + timedelta(days=2)),
        ("stock_take", 8, 0, 7, None, 3, T0),                    # reset as the first row
    ], "kind string, event_id long, line_id long, product_id long, delta long, set_to long, created_at timestamp_ntz")
    mv = mv.withColumn("reference_id", F.lit(None).cast("bigint")).withColumn("notes", F.lit(None).cast("string"))
    inv = spark.createDataFrame([(5, 10, None, None, None)], "product_id long, quantity long, min_stock_level long, "
                                                             "max_stock_level long, last_updated timestamp_ntz")
    posted, rejected = lg.post_movements(mv, inv)
    got = {r.event_id: (r.before_quantity, r.after_quantity) for r in posted.collect()}
    assert got == {1: (10, 7), 2: (7, 20), 3: (20, 25), 4: (25, -15), 6: (0, 4), 7: (4, 3), 8: (0, 3)}
    assert [(r.event_id, r.reason) for r in rejected.collect()] == [(5, "no_inventory_row")]
    closing = {r.product_id: (r.quantity, r.min_stock_level) for r in
               lg.close_inventory(lg.ledger_rows(posted), inv).collect()}
    assert closing == {5: (-15, None), 6: (3, 10), 7: (3, 10)}


def _serial_ledger(mv: pd.DataFrame, opening: dict) -> dict:
    rank = {"sale": 1, "cancellation": 2, "receipt": 3, "issue": 4, "stock_take": 5}
    mv = mv.assign(r=mv.kind.map(rank)).sort_values(
        ["product_id", "created_at", "r", "event_id", "line_id"], na_position="first")
    out = {}
    for pid, g in mv.groupby("product_id", sort=False):
        bal = opening.get(pid)
        for row in g.itertuples():
            if bal is None:
                if row.kind not in ("receipt", "stock_take"):
                    continue
                bal = 0
            before = bal
            bal = int(row.set_to) if row.kind == "stock_take" else bal + int(row.delta)
            out[(row.kind, row.event_id, row.line_id)] = (before, bal)
    return out


def _movements(t):
    counts = lg.stock_count_verdicts(t.stock_counts, t.products)
    status = process_status_changes(t.status_changes, t.sales_orders, t.stock_in)
    return lg.stock_movements(t.sales_orders, t.sales_order_items, status, t.stock_in_items, t.stock_out,
                              t.stock_out_items, counts, t.products)


def test_ledger_equals_serial_model_on_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        t = Tables(spark, folder)
        mv = _movements(t)
        posted, rejected = lg.post_movements(mv, t.inventory)
        opening = dict(t.inventory.select("product_id", "quantity").toPandas().itertuples(index=False))
        expected = _serial_ledger(mv.toPandas(), opening)
        got = {(r.kind, r.event_id, r.line_id): (r.before_quantity, r.after_quantity) for r in posted.collect()}
        assert got == expected
        assert posted.count() + rejected.count() == mv.count()


def test_newest_logs_bounds_inclusive(spark):
    rows = [("sale", i, i, datetime(2025, 3, 31, 23, 59, 59) - timedelta(days=i)) for i in range(0, 5)]
    logs = spark.createDataFrame(rows, "kind string, event_id long, line_id long, created_at timestamp_ntz")
    got = [r.event_id for r in lg.newest_logs(logs, "2025-03-28", "2025-03-31").collect()]
    assert got == [0, 1, 2, 3]
    assert lg.newest_logs(logs, "2025-04-01", "2025-03-01").count() == 0
    assert [r.event_id for r in lg.newest_logs(logs, limit=2).collect()] == [0, 1]


def test_movements_are_dealt_once(spark, small_dir):
    """Long histories shouldn't be moved again and again: every row goes to its product's task one time."""
    t = Tables(spark, small_dir)
    sales = lg.sale_movements(t.sales_orders, t.sales_order_items).localCheckpoint()
    posted, _ = lg.post_movements(sales, t.inventory, t.products)
    plan = posted.select("line_id", "after_quantity")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [product_id") == 2  # all rows, and those of very busy products
    assert "Sort [" not in plan


def test_cut_histories_of_known_products_only(spark):
    # Made-up movements: product 1 has many, product 2 isn't in the catalogue, product 3 has no stock row.
    at = "timestamp_ntz'2024-01-01 00:00:00'"
    moves = spark.range(1000).selectExpr(
        "if(id % 50 = 0, 'stock_take', 'sale') as kind", "id as event_id", "id as line_id", "if(id < 990, 1L, id % 2 + 2) as product_id",
        "if(id % 50 = 0, null, -1L) as delta", "if(id % 50 = 0, 100L, null) as set_to", "id as reference_id", "'' as notes", f"if(id % 3 = 0, null, {at}) as created_at")
    stock = spark.createDataFrame([(1, 7), (2, 7)], "product_id long, quantity long")
    products = spark.createDataFrame([(1,), (1,), (3,)], "id long")
    posted, rejected = lg.post_movements(moves, stock, products, chunk_bits=4)
    got = {(r.kind, r.event_id, r.line_id): (r.before_quantity, r.after_quantity) for r in posted.collect()}
    assert got == _serial_ledger(moves.where("product_id = 1").toPandas(), {1: 7}) and len(got) == 990
    assert {r.product_id for r in rejected.collect()} == {3} and rejected.count() == 5


def test_order_lines_are_dealt_once_for_sales_and_cancellations(spark, tmp_path):
    lines = spark.createDataFrame([(1, 1, 5, 2), (2, 2, 5, 1)], "id long, order_id long, product_id long, quantity long")
    price = F.lit(1).cast("decimal(10,2)")
    write_table(lines.withColumns({"price": price, "subtotal": price}), str(tmp_path), "sales_order_items")
    items = read_table(spark, str(tmp_path), "sales_order_items")
    orders = spark.createDataFrame([(1, T0), (2, T0)], "id long, created_at timestamp_ntz")
    verdicts = spark.createDataFrame([("sales_order", 2, 0, True, T0)], "doc_type string, doc_id long, seq long, posts_stock boolean, created_at timestamp_ntz")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        moves = lg.sale_movements(orders, items).unionByName(lg.cancellation_movements(verdicts, items))
        plan = moves._jdf.queryExecution().executedPlan().toString()
        assert sorted((m.kind, m.line_id, m.product_id, m.delta) for m in moves.collect()) == [
            ("cancellation", 2, 5, 1), ("sale", 1, 5, -2), ("sale", 2, 5, -1)]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "ReusedExchange" in plan


def test_document_notes_are_written_again(spark):
    rows = [("sale", 4, "销售订单 #4"), ("cancellation", 4, "订单 #4 已取消"), ("receipt", 7, "入库单 #7"), ("issue", 8, "出库单 #8"),
            ("stock_take", None, "counted twice")]
    moves = spark.createDataFrame(rows, "kind string, reference_id long, notes string")
    bare = lg.drop_document_notes(moves)
    assert [r.notes for r in bare.where("notes is not null").collect()] == ["counted twice"]
    assert sorted(map(tuple, lg.add_document_notes(bare).collect()), key=str) == sorted(rows, key=str)
