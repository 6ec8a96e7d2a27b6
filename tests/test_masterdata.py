from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from stockflow.operators import masterdata as md
from stockflow.operators.access import every_permission, load_user_roster, resolve_permissions

PRODUCT_SCHEMA = ("id long, name string, price decimal(10,2), cost decimal(10,2), stock long, category string, "
                  "barcode string, created_at timestamp_ntz")


def _products(spark, rows):
    t = datetime(2024, 1, 1)
    return spark.createDataFrame([(i, n, Decimal(p), None, None, None, b, t) for i, n, p, b in rows], PRODUCT_SCHEMA)


def test_add_products_barcode_rules(spark):
    batch = _products(spark, [
        (1, " Tea ", "1.00", "AB1"), (2, "Tea 2", "0.00", "ab1"),    # same barcode in other case
        (3, "　", "1.00", "X"), (4, "Milk", "1.00", "X"),            # blank name does not hold X
        (5, "A", "1.00", None), (6, "B", "1.00", None),               # NULL never collides
        (7, "C", "1.00", ""), (8, "D", "1.00", " "),                  # empty collides with empty
    ])
    got = {r.id: (r.accepted, r.reason, r.new_id) for r in md.add_products(batch).collect()}
    assert got == {1: (True, None, 1), 2: (False, "duplicate_barcode", None), 3: (False, "missing_name", None),
                   4: (True, None, 2), 5: (True, None, 3), 6: (True, None, 4), 7: (True, None, 5),
                   8: (False, "duplicate_barcode", None)}


def test_add_products_compares_barcodes_once(spark):
    found = md.add_products(_products(spark, [(1, "Tea", "1.00", "AB1"), (2, "Milk", "1.00", "ab1")]))
    # What is left to do joins stored verdicts and new ids, not folded barcodes.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert {r.id: r.new_id for r in found.collect()} == {1: 1, 2: None}


def test_update_products_checks_other_ids(spark):
    products = _products(spark, [(1, "Tea", "1.00", "AB"), (2, "Milk", "2.00", "ab "), (3, "Salt", "1.00", "Z")])
    changes = products.where("id in (1, 3)").withColumn("name", F.when(F.col("id") == 3, F.lit(" ")).otherwise(
        F.col("name"))).unionByName(_products(spark, [(9, "New", "1.00", None)]))
    verdicts, new = md.update_products(products, changes)
    got = {r.id: (r.accepted, r.reason) for r in verdicts.collect()}
    assert got == {1: (False, "duplicate_barcode"), 3: (False, "missing_name"), 9: (False, "unknown_id")}
    assert new.count() == 3


def test_repeated_and_clashing_edits_keep_rows_and_barcodes_apart(spark):
    products = _products(spark, [(1, "Tea", "1.00", "a"), (2, "Milk", "2.00", "b"), (3, "Salt", "1.00", None)])
    edits = [(0, 1, "Tea 1", "C"), (1, 3, "Salt", "c "), (2, 1, "Tea 2", "d"), (3, 3, "Salt 2", "A"), (4, 2, "Milk", "á"), (5, 1, " ", "e"), (6, 3, "Salt 3", None)]
    changes = spark.createDataFrame(edits, "seq long, id long, name string, barcode string").selectExpr(
        "*", "cast(1 as decimal(10,2)) as price", "cast(null as decimal(10,2)) as cost", "5L as stock", "'x' as category")
    verdicts, new = md.update_products(products, changes)
    assert sorted((r.id, r.accepted, r.reason or "") for r in verdicts.collect()) == [
        (1, False, "missing_name"), (1, True, ""), (1, True, ""), (2, False, "duplicate_barcode"),
        (3, False, "duplicate_barcode"), (3, True, ""), (3, True, "")]
    assert sorted((r.id, r.name, r.barcode) for r in new.collect()) == [(1, "Tea 2", "d"), (2, "Milk", "b"), (3, "Salt 3", None)]


def test_supplier_edits_run_in_sequence(spark):
    old = datetime(2020, 1, 1)
    suppliers = spark.createDataFrame([(1, "A", None, "1", None, None, old, old), (2, "B", None, "2", None, None, old, old)],
                                      "id long, name string, contact_person string, phone string, email string, address string, created_at timestamp_ntz, updated_at timestamp_ntz")
    edits = [(0, 1, "A2", "1"), (1, 1, "A2", "1"), (2, 1, "", "9"), (3, 2, "B ", "2"), (4, 7, "New", "3")]
    changes = spark.createDataFrame(edits, "seq long, id long, name string, phone string").selectExpr(
        "*", "cast(null as string) as contact_person", "cast(null as string) as email", "cast(null as string) as address")
    verdicts, new = md.update_suppliers(suppliers, changes, F.lit("2026-01-01").cast("timestamp_ntz"))
    found = sorted((r.id, r.accepted, r.changed, r.name or "") for r in verdicts.collect())
    assert found == [(1, False, False, "A2"), (1, True, False, "A2"), (1, True, True, "A2"), (2, True, False, "B"), (7, False, False, "")]
    assert sorted((r.id, r.name, r.updated_at.year) for r in new.collect()) == [(1, "A2", 2026), (2, "B", 2020)]


def test_deletes_blocked_by_references(spark):
    customers = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    orders = spark.createDataFrame([(10, 1), (11, 1), (12, None)], "id long, customer_id long")
    verdicts, remaining = md.delete_customers(customers, orders, customers.select("id"))
    assert {r.customer_id: r.deleted for r in verdicts.collect()} == {1: False, 2: True, 3: True}
    assert [r.id for r in remaining.collect()] == [1]


def test_unique_violations_ignore_case_accents_and_padding(spark):
    df = spark.createDataFrame([(1, "Ab"), (2, " áb"), (3, None), (4, None), (5, ""), (6, "")], "id long, phone string")
    got = {(r.id, r.first_id) for r in md.unique_violations(df, "customers", "phone").collect()}
    assert got == {(2, 1), (6, 5)}


def test_validate_customers_first_rule(spark):
    rows = [(1, "Ann", "123", None, 5), (2, "  ", "1", None, None), (3, "Bo", None, None, 1),
            (4, "Cy", "1" * 21, None, 1), (5, "Di", "1", "x" * 51, None)]
    df = spark.createDataFrame(rows, "id long, name string, phone string, email string, points long")
    got = {r.id: (r.valid, r.reason, r.points) for r in md.validate_customers(df).collect()}
    assert got == {1: (True, None, 5), 2: (False, "missing_name", 0), 3: (False, "missing_phone", 1),
                   4: (False, "phone_too_long", 1), 5: (False, "email_too_long", 0)}


def test_roster_and_permissions(spark):
    # Made-up staff names for the test.
    rows = [(1, " 王建 ", "仓库总监"), (2, "王建", "销售总监"), (3, "", "总经理"), (4, "li", "总经理"), (5, "Li", "经理")]
    roster = load_user_roster(spark.createDataFrame(rows, "source_id long, username string, role string"))
    got = {r.source_id: (r.accepted, r.reason) for r in roster.collect()}
    assert got == {1: (True, None), 2: (False, "duplicate_username"), 3: (False, "missing_username"),
                   4: (True, None), 5: (False, "bad_role")}
    users = roster.where("accepted")
    perms = {(r.username, r.permission): r.allowed for r in resolve_permissions(every_permission(users), users).collect()}
    assert perms[("王建", "MANAGE_INVENTORY")] and not perms[("王建", "MANAGE_USERS")]
    assert perms[("li", "MANAGE_USERS")] and len(perms) == 12
