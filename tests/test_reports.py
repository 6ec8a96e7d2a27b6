"""Management reports against worked-out rows and plain-Python models."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockflow.operators import reports
from stockflow.operators.rules import table_breaches
from stockflow.plans import reports as jobs
from stockflow.plans.ledger import close_inventory, rebuild_stock_ledger
from stockflow.plans.reports import customer_retention
from stockflow.sources.tables import SPECS, read_table

RANK = {"sale": 1, "cancellation": 2, "receipt": 3, "issue": 4, "stock_take": 5}


def ledger_order(row):
    return row.created_at or datetime.min, RANK[row.kind], row.event_id, row.line_id


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(request, spark, data_root):
    """A folder of tables and its ledger rows by product, in ledger order."""
    folder, rows = f"{data_root}/{request.param}", defaultdict(list)
    for row in sorted(rebuild_stock_ledger(spark, folder).collect(), key=ledger_order):
        rows[row.product_id].append(row)
    return folder, rows


def test_statement_follows_the_ledger(spark, shop):
    folder, ledger = shop
    expected = {}
    for product, rows in ledger.items():
        for row in rows:
            month = row.created_at and date(row.created_at.year, row.created_at.month, 1)
            entry = expected.setdefault((product, month), [row.before_quantity, 0, 0, 0, 0, 0, 0])
            entry[RANK[row.kind]] += row.quantity_change
            entry[6] = row.after_quantity
    got = {tuple(r)[:2]: list(r)[2:] for r in jobs.monthly_stock_statement(spark, folder).collect()}
    assert got == expected and got


def test_stock_is_valued_first_in_first_out(spark, shop):
    folder, ledger = shop
    paid = {r.id: r.cost_price for r in read_table(spark, folder, "stock_in_items").collect()}
    costs = {r.id: r.cost or Decimal(0) for r in read_table(spark, folder, "products").collect()}
    expected = {}
    for product, quantity in close_inventory(spark, folder).select("product_id", "quantity").collect():
        left, value = max(quantity, 0), Decimal(0)
        for row in reversed(ledger[product]):
            if row.kind == "receipt":
                used = min(left, row.quantity)
                left, value = left - used, value + used * paid[row.line_id]
        expected[product] = (quantity, max(quantity, 0) - left, value + left * costs.get(product, Decimal(0)))
    got = {r.product_id: (r.quantity, r.received_units, r.stock_value) for r in jobs.value_closing_stock(spark, folder).collect()}
    assert got == expected and got


def test_time_without_stock(spark, shop):
    folder, ledger = shop
    first, last = datetime(2024, 1, 1), datetime(2026, 1, 1)
    opening = {r.product_id: r.quantity for r in read_table(spark, folder, "inventory").collect()}
    expected = {}
    for product in opening.keys() | ledger.keys():
        states = {first: opening[product] <= 0} if product in opening else {}
        for row in ledger[product]:
            states[max(row.created_at or first, first)] = row.after_quantity <= 0
        spells, since = [], None
        for at, out in [*((at, out) for at, out in sorted(states.items()) if at < last), (last, False)]:
            if since is not None and not out:
                spells.append(int((at - since).total_seconds()))
            since = (since or at) if out else None
        beyond = sum(max(0, r.quantity - max(0, r.before_quantity)) for r in ledger[product] if r.kind == "sale")
        expected[product] = (len(spells), sum(spells), max(spells, default=0), beyond)
    got = {r[0]: tuple(r)[1:] for r in jobs.measure_stockouts(spark, folder).collect()}
    assert got == expected and any(x[0] > 1 for x in got.values())


def test_customers_who_buy_again(spark, shop):
    folder, _ = shop
    known = {r.id for r in read_table(spark, folder, "customers").collect()}
    spent = defaultdict(lambda: defaultdict(Decimal))
    for r in read_table(spark, folder, "sales_orders").collect():
        if r.status == "completed" and r.created_at and r.customer_id in known:
            spent[r.customer_id][r.created_at.date().replace(day=1)] += r.final_amount
    expected, sizes = defaultdict(lambda: [0, Decimal(0)]), defaultdict(int)
    for months in spent.values():
        sizes[min(months)] += 1
        for month, amount in months.items():
            entry = expected[min(months), month]
            entry[0], entry[1] = entry[0] + 1, entry[1] + amount
    got = {(r.cohort, r.month): (r.cohort_size, r.active_customers, r.revenue) for r in jobs.customer_retention(spark, folder).collect()}
    assert got == {k: (sizes[k[0]], *v) for k, v in expected.items()} and got


def test_order_sheets(spark):
    money = "total_amount decimal(10,2), discount decimal(10,2), final_amount decimal(10,2)"
    orders = spark.createDataFrame(
        [(1, 1, Decimal(8999), None, Decimal(-3), "CASH", None, None), (2, 2, Decimal(1), Decimal(1), Decimal(0), None, "completed", None),
         (3, 9, Decimal(1), None, Decimal(1), None, None, None)],
        f"id long, customer_id long, {money}, payment_method string, status string, created_at timestamp_ntz")
    customers = spark.createDataFrame([(1, "Ann", "12"), (2, "Bo", None)], "id long, name string, phone string")
    products = spark.createDataFrame([(1, "Tea"), (2, "Milk")], "id long, name string")
    items = spark.createDataFrame([(8, 1, 1, 2, Decimal(1), Decimal(2)), (7, 1, 2, 1, Decimal(3), Decimal(3)), (9, 1, 5, 1, Decimal(3), Decimal(3))],
                                  "id long, order_id long, product_id long, quantity long, price decimal(10,2), subtotal decimal(10,2)")
    first, second = reports.order_sheets(orders, items, customers, products).orderBy("order_id").collect()
    assert tuple(first)[2:8] == ("Ann (12)", "Cash", None, "¥8999.00", "¥0.00", "¥-3.00")
    assert [x.product_name for x in first.lines] == ["Milk", "Tea"]
    assert (second.customer, second.status, second.lines) == ("Bo", "Completed", [])


def test_breaches_of_column_rules(spark):
    rows = [(1, 5, "ok"), (2, None, "　"), (3, -1, None), (3, -1, None)]
    counts = spark.createDataFrame(rows, "seq long, quantity long, notes string")
    got = sorted(tuple(r)[1:] for r in table_breaches(counts, SPECS["stock_counts"]).collect())
    assert got == [("notes", "required", 2), ("notes", "required", 3), ("quantity", "range", 3), ("quantity", "required", 2)]
    issues = spark.createDataFrame([(1, "x" * 51, "Gift", None), (2, " " + "x" * 50, "gift", None)], "id long, reference_no string, reason string, created_by string")
    assert {tuple(r)[1:] for r in table_breaches(issues, SPECS["stock_out"]).collect()} == {("reference_no", "length", 1), ("reason", "enum", 1)}


def test_retention_sums_up_purchases_before_it_looks_up_customers(spark, small_dir):
    plan = customer_retention(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "sum(final_amount" in plan.split("Join Inner")[-1]


def test_baskets_are_paired_a_limited_number_of_lines_to_a_task(spark, monkeypatch):
    monkeypatch.setattr(reports, "BASKET_LINES", 10)
    orders = spark.range(300).select("id", F.lit("completed").alias("status"))
    items = spark.range(900).select((F.col("id") % 300).alias("order_id"), (F.col("id") % 7).alias("product_id"), F.lit(1).alias("quantity"))
    found = reports.bought_together(orders, items)
    assert "hashpartitioning(order_id" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 91), REPARTITION_BY_NUM" in plan
    # Ids 300 apart are 6 apart in steps of 7, so each order holds three products.
    assert found.agg(F.sum("together")).first()[0] == 900
