"""Catalogue, customer and supplier upkeep as bulk operators.

Parquet tables take no ``UPDATE`` or ``DELETE``, so inserts, edits and
deletes are joins and unions that return the new table next to per-row
verdicts. Uniqueness is checked with a partial-then-final aggregate per key
(which collapses a hot value such as a repeated empty barcode before the
shuffle) and a join back, which adaptive execution splits when skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.ids import assign_ids
from stockflow.functions.lookup import busy_keys, join_busy
from stockflow.functions.money import format_money, parse_money
from stockflow.functions.text import clean_text, fold_key, is_blank
from stockflow.operators.claims import settle_claims
from stockflow.session import StagedTables
from stockflow.sources.tables import SPECS


def _first_reason(*checks: tuple[Column, str]) -> Column:
    out = None
    for cond, label in checks:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


# ---------------------------------------------------------------- row checks

def validate_products(products: DataFrame) -> DataFrame:
    """Per product row: trimmed name and the first broken catalogue rule."""
    name = clean_text(F.col("name"))
    reason = _first_reason(
        (name.isNull() | (name == ""), "missing_name"),
        (F.char_length(name) > 50, "name_too_long"),
        (F.col("price").isNull(), "missing_price"),
        (F.char_length(clean_text(F.col("category"))) > 30, "category_too_long"),
        (F.char_length(clean_text(F.col("barcode"))) > 50, "barcode_too_long"),
    )
    return products.select("id", name.alias("clean_name"), reason.isNull().alias("valid"), reason.alias("reason"))


def validate_customers(customers: DataFrame) -> DataFrame:
    """Per customer row: trimmed name and phone, points defaulted, first broken rule."""
    name, phone, email = (clean_text(F.col(c)) for c in ("name", "phone", "email"))
    reason = _first_reason(
        (name.isNull() | (name == ""), "missing_name"),
        (F.char_length(name) > 50, "name_too_long"),
        (phone.isNull() | (phone == ""), "missing_phone"),
        (F.char_length(phone) > 20, "phone_too_long"),
        (F.char_length(email) > 50, "email_too_long"),
    )
    return customers.select("id", name.alias("name"), phone.alias("phone"),
                            F.coalesce(F.col("points"), F.lit(0)).alias("points"),
                            reason.isNull().alias("valid"), reason.alias("reason"))


def clean_customer_fields(customers: DataFrame) -> DataFrame:
    """Customer text fields stripped of leading and trailing Unicode white space."""
    return customers.select("id", *[clean_text(F.col(c)).alias(c) for c in ("name", "phone", "email", "address")])


def price_labels(products: DataFrame) -> DataFrame:
    """Prices as money text and read back: the round trip is exact."""
    text = format_money(F.col("price"))
    return products.select("id", text.alias("price_text"), format_money(F.col("cost")).alias("cost_text"),
                           parse_money(text).alias("parsed_price"))


def conform_schema(df: DataFrame, table: str, defaults: dict[str, Column]) -> DataFrame:
    """Add the columns a table's current schema has and ``df`` lacks, with defaults.

    Columns already present are never overwritten; the output follows the
    declared column order.
    """
    spec = SPECS[table]
    present = set(df.columns)
    cols = []
    for f in spec.schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def legacy_product_defaults() -> dict[str, Column]:
    """Defaults of the columns added to the catalogue after its first version."""
    return {"cost": F.lit("0.00").cast("decimal(10,2)"), "stock": F.lit(0), "category": F.lit(""),
            "barcode": F.lit("")}


def conform_legacy_products(products: DataFrame) -> DataFrame:
    return conform_schema(products, "products", legacy_product_defaults())


# ----------------------------------------------------------- uniqueness

def unique_violations(df: DataFrame, table: str, column: str, id_col: str = "id") -> DataFrame:
    """Rows whose value repeats one held by a lower id (trimmed, ignoring case and accents)."""
    keyed = df.select(F.col(id_col).alias("id"), fold_key(clean_text(F.col(column))).alias("_k")) \
        .where(F.col("_k").isNotNull())
    firsts = keyed.groupBy("_k").agg(F.min("id").alias("first_id"))
    return (keyed.join(firsts, "_k", "inner").where(F.col("id") > F.col("first_id"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "id", "first_id"))


def _first_holder_flag(df: DataFrame, column: str, eligible: Column, stored: DataFrame | None = None) -> DataFrame:
    """``_dup`` is true when an eligible row with a lower id, or any stored row, holds the same non-NULL value.

    Values are compared trimmed, ignoring case and accents.
    """
    key = fold_key(clean_text(F.col(column)))
    keyed = df.withColumn("_k", key)
    firsts = (keyed.where(eligible & F.col("_k").isNotNull())
              .groupBy("_k").agg(F.min("id").alias("_first")))
    found = keyed.join(firsts, "_k", "left").withColumn("_dup", F.coalesce(F.col("_first") < F.col("id"), F.lit(False)))
    if stored is not None:
        held = stored.select(key.alias("_k")).where(F.col("_k").isNotNull()).groupBy("_k").agg(F.lit(True).alias("_held"))
        found = found.join(held, "_k", "left").withColumn("_dup", F.col("_dup") | F.col("_held").isNotNull()).drop("_held")
    return found.drop("_first")


def _number_accepted(verdicts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``new_id`` for accepted rows in id order, from 1 or from the highest stored id + 1."""
    # Stored, since sorting reads the verdicts twice and the join once more, and comparing folded texts is dear.
    verdicts = StagedTables(verdicts.sparkSession, "verdicts").write(verdicts)
    start = 1 if stored is None else (stored.agg(F.max("id")).first()[0] or 0) + 1
    accepted = assign_ids(verdicts.where(F.col("accepted")).select("id"), "id", "new_id", start=start)
    return verdicts.join(accepted, "id", "left")


# ------------------------------------------------------------- inserts

def add_products(batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Insert a batch into an empty catalogue or a ``stored`` one: name required, barcode unique.

    Rows are taken in id order; a barcode collides (ignoring case and
    accents) with any stored row and with an earlier accepted one, NULL never
    collides and an empty barcode collides with another empty one. Returns
    per-row verdicts and ``new_id`` for accepted rows: 1, 2, 3..., or on from the
    highest stored id.
    """
    rows = batch.withColumns({"name": clean_text(F.col("name")), "barcode": clean_text(F.col("barcode"))})
    name_ok = ~is_blank(F.col("name"))
    flagged = _first_holder_flag(rows, "barcode", name_ok, stored)
    reason = _first_reason((~name_ok, "missing_name"), (F.col("_dup"), "duplicate_barcode"))
    verdicts = flagged.select("id", "name", "barcode", reason.isNull().alias("accepted"), reason.alias("reason"))
    return _number_accepted(verdicts, stored).select("id", "name", "barcode", "accepted", "reason", "new_id")


def add_customers(batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Insert a batch of customers: name and phone required, phone unique, points default 0.

    Phones and ids are treated as barcodes and ids by :func:`add_products`.
    """
    rows = batch.withColumns({c: clean_text(F.col(c)) for c in ("name", "phone", "email")})
    name_ok = ~is_blank(F.col("name"))
    phone_ok = ~is_blank(F.col("phone"))
    flagged = _first_holder_flag(rows, "phone", name_ok & phone_ok, stored)
    reason = _first_reason((~name_ok, "missing_name"), (~phone_ok, "missing_phone"),
                           (F.col("_dup"), "duplicate_phone"))
    verdicts = flagged.select("id", "phone", F.coalesce(F.col("points"), F.lit(0)).alias("points"),
                              reason.isNull().alias("accepted"), reason.alias("reason"))
    return _number_accepted(verdicts, stored).select("id", "phone", "points", "accepted", "reason", "new_id")


def add_suppliers(batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Insert a batch of suppliers: name required; duplicate names are allowed."""
    name = clean_text(F.col("name"))
    reason = F.when(name.isNull() | (name == ""), F.lit("missing_name"))
    verdicts = batch.select("id", name.alias("name"), reason.isNull().alias("accepted"), reason.alias("reason"))
    return _number_accepted(verdicts, stored).select("id", "name", "accepted", "reason", "new_id")


ADDERS = {"products": add_products, "customers": add_customers, "suppliers": add_suppliers}


def add_to_stored(stored: dict[str, DataFrame], batches: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Insert batches of products, customers and suppliers into tables that hold rows.

    Returns one verdict per batch row (``table_name``, ``source_id``, ``accepted``, ``reason``,
    ``new_id``) and the new tables: stored rows as they are, and accepted rows with their
    new ids, trimmed texts and 0 for missing points. Stock rows aren't created.
    """
    verdicts, tables = None, {}
    for name, batch in batches.items():
        found = ADDERS[name](batch, stored[name])
        rows = found.select(F.lit(name).alias("table_name"), F.col("id").alias("source_id"), "accepted", "reason", "new_id")
        verdicts = rows if verdicts is None else verdicts.unionByName(rows)
        fields = {f.name: clean_text(F.col(f.name)) for f in batch.schema if isinstance(f.dataType, T.StringType)}
        if "points" in batch.columns:
            fields["points"] = F.coalesce("points", F.lit(0)).cast("bigint")
        new = batch.withColumns(fields).join(found.where("accepted").select("id", "new_id"), "id")
        new = new.withColumn("id", F.col("new_id")).select(*stored[name].columns)
        tables[name] = stored[name].unionByName(new)
    return verdicts, tables


# --------------------------------------------------------------- edits

def _number_changes(changes: DataFrame) -> DataFrame:
    """Changes with ``seq`` from 0: as given, or in order of id where they have none."""
    return changes if "seq" in changes.columns else assign_ids(changes, "id", "seq", start=0)


def _free_keys(stored: DataFrame, changes: DataFrame, column: str) -> DataFrame:
    """``seq`` and ``_free``: whether no other row holds a change's value at its turn.

    Values are compared trimmed, ignoring case and accents; NULL never collides.
    """
    folded = fold_key(clean_text(F.col(column)))
    held, asked = stored.select("id", folded.alias("_k")), changes.select("seq", "id", folded.alias("_k"))
    # One spelling stands for all that count as equal.
    names = held.select("_k").unionByName(asked.select("_k")).where("_k is not null").groupBy("_k").agg(
        F.min(F.collate(F.col("_k"), "UTF8_BINARY")).alias("key"))
    held, asked = (rows.join(names, "_k", "left").withColumnRenamed("id", "entry").drop("_k") for rows in (held, asked))
    return settle_claims(held, asked).withColumnRenamed("accepted", "_free")


def _apply_last(table: DataFrame, changes: DataFrame, fields: list[str]) -> DataFrame:
    """``table`` with ``fields`` from the last accepted change of each id."""
    last = changes.where("accepted").groupBy("id").agg(F.max_by(F.struct(*fields), "seq").alias("_last"))
    values = [F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c) for c in table.columns]
    return table.join(last, "id", "left").select(*values)


def _edit_unique(table: DataFrame, changes: DataFrame, fields: list[str], column: str,
                 checks: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """Changes with ``accepted`` and ``reason``, and the new table; ``column`` stays unique."""
    staged = StagedTables(table.sparkSession, "edits")
    known = table.select("id", F.lit(True).alias("_known"))
    rows = _number_changes(changes).join(known, "id", "left")
    rows = staged.write(rows.withColumn("_static", _first_reason((F.col("_known").isNull(), "unknown_id"), *checks)))
    rows = rows.join(_free_keys(table, rows.where("_static is null"), column), "seq", "left")
    reason = F.coalesce("_static", F.when(~F.col("_free"), F.lit(f"duplicate_{column}")))
    rows = staged.write(rows.select("seq", "id", *fields, reason.isNull().alias("accepted"), reason.alias("reason")))
    return rows, _apply_last(table, rows, fields)


def update_products(products: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply product edits by id; returns (verdicts, new catalogue).

    Changes run in the order of their column ``seq``, or of id where they have none. A
    change is refused for an unknown id, a blank name, or a non-NULL barcode that a
    different product holds at that moment (ignoring case and accents, trimmed).
    Accepted changes replace name, price, cost, stock, category and barcode, so the last
    one of a product stands; inventory is not touched.
    """
    fields = ["name", "price", "cost", "stock", "category", "barcode"]
    changes = changes.withColumns({c: clean_text(F.col(c)) for c in ("name", "barcode")})
    rows, new_table = _edit_unique(products, changes, fields, "barcode", [(is_blank(F.col("name")), "missing_name")])
    stored = products.select("id", F.col("name").alias("_name"), F.col("category").alias("_category"))
    shown = [F.when(F.col("accepted"), F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in ("name", "category")]
    return rows.join(stored, "id", "left").select("id", *shown, "accepted", "reason"), new_table


def update_customers(customers: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply customer edits by id with the insert checks; returns (verdicts, new table).

    Order, unique phones and repeated edits are treated as by :func:`update_products`.
    """
    fields = ["name", "phone", "email", "address", "points"]
    changes = changes.withColumns({c: clean_text(F.col(c)) for c in ("name", "phone", "email", "address")})
    checks = [(is_blank(F.col("name")), "missing_name"), (is_blank(F.col("phone")), "missing_phone")]
    rows, new_table = _edit_unique(customers, changes, fields, "phone", checks)
    stored = customers.select("id", F.col("email").alias("_email"))
    email = F.when(F.col("accepted"), F.col("email")).otherwise(F.col("_email"))
    return rows.join(stored, "id", "left").select("id", email.alias("email"), "accepted", "reason"), new_table


def update_suppliers(suppliers: DataFrame, changes: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Apply supplier edits in sequence; ``updated_at`` moves to ``as_of`` only when a value really changed.

    Edits of unknown suppliers and blank names are refused. Returns (verdicts, new table);
    a verdict shows the supplier as it stands after the change, NULL if there is none.
    """
    fields = ["name", "contact_person", "phone", "email", "address"]
    stored = suppliers.select("id", F.struct(*fields, "updated_at").alias("_stored"))
    rows = _number_changes(changes.withColumns({c: clean_text(F.col(c)) for c in fields})).join(stored, "id", "left")
    rows = rows.withColumn("accepted", F.col("_stored").isNotNull() & ~is_blank(F.col("name")))
    earlier = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.last(F.when(F.col("accepted"), F.struct(*fields)), ignorenulls=True).over(earlier), F.struct(*[F.col(f"_stored.{c}").alias(c) for c in fields]))
    changed = F.col("accepted") & ~F.struct(*fields).eqNullSafe(F.col("_before"))
    rows = rows.withColumn("_before", before).withColumn("changed", changed)
    moved = F.max("changed").over(Window.partitionBy("id").orderBy("seq"))
    rows = rows.withColumn("updated_at", F.when(moved, as_of).otherwise(F.col("_stored.updated_at")))
    verdicts = rows.select("id", F.when(F.col("accepted"), F.col("name")).otherwise(F.col("_before.name")).alias("name"), "accepted", "changed", "updated_at")
    return verdicts, _apply_last(suppliers, rows, [*fields, "updated_at"])


# -------------------------------------------------------------- deletes

def blocked_deletes(ids: DataFrame, blockers: list[tuple[str, DataFrame]], id_col: str) -> DataFrame:
    """Per requested id: the first blocker (by list order) that refers to it, else NULL.

    Each blocker is a one-column DataFrame of referring ids; it is reduced to
    distinct ids (a partial aggregate) before meeting the requests.
    """
    out = ids.select(F.col(id_col)).distinct()
    reason = None
    for label, refs in blockers:
        tag = f"_b_{label}"
        r = refs.toDF(id_col).where(F.col(id_col).isNotNull()).distinct().withColumn(tag, F.lit(True))
        out = out.join(r, id_col, "left")
        cond = F.col(tag).isNotNull()
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    return out.select(id_col, reason.alias("blocked_by"))


def delete_products(tables: dict[str, DataFrame], ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete products no order, receipt, issue line or stock-take refers to.

    Returns (verdicts, products without deleted rows, inventory without their rows).
    """
    blockers = [
        ("order_lines", tables["sales_order_items"].select("product_id")),
        ("receipt_lines", tables["stock_in_items"].select("product_id")),
        ("issue_lines", tables["stock_out_items"].select("product_id")),
        ("stock_takes", tables["stock_counts"].select("product_id")),
    ]
    verdicts = blocked_deletes(ids.toDF("product_id"), blockers, "product_id") \
        .select("product_id", F.col("blocked_by").isNull().alias("deleted"), "blocked_by")
    gone = verdicts.where("deleted").select("product_id")
    products = tables["products"].join(gone.withColumnRenamed("product_id", "id"), "id", "left_anti")
    inventory = tables["inventory"].join(gone, "product_id", "left_anti")
    return verdicts, products, inventory


def delete_customers(customers: DataFrame, orders: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete customers without orders of any status; returns (verdicts, new table)."""
    verdicts = blocked_deletes(ids.toDF("customer_id"), [("orders", orders.select("customer_id"))], "customer_id") \
        .select("customer_id", F.col("blocked_by").isNull().alias("deleted"))
    gone = verdicts.where("deleted").select(F.col("customer_id").alias("id"))
    return verdicts, customers.join(gone, "id", "left_anti")


def delete_suppliers(suppliers: DataFrame, ids: DataFrame, stock_in: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Delete suppliers; only goods receipts that refer to one block it."""
    blockers = [] if stock_in is None else [("receipts", stock_in.select("supplier_id"))]
    req = ids.toDF("supplier_id")
    if blockers:
        verdicts = blocked_deletes(req, blockers, "supplier_id") \
            .select("supplier_id", F.col("blocked_by").isNull().alias("deleted"))
    else:
        verdicts = req.distinct().withColumn("deleted", F.lit(True))
    gone = verdicts.where("deleted").select(F.col("supplier_id").alias("id"))
    return verdicts, suppliers.join(gone, "id", "left_anti")


def delete_cancelled_receipts(stock_in: DataFrame, stock_in_items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete receipts stored as ``cancelled`` and, by cascade, their lines.

    Returns (deleted receipts with their line counts, new receipts, new lines).
    """
    gone = stock_in.where(F.col("status") == "cancelled").select(F.col("id").alias("stock_in_id")).distinct()
    counts = stock_in_items.groupBy("stock_in_id").agg(F.count(F.lit(1)).alias("_n"))
    report = gone.join(counts, "stock_in_id", "left").select(
        "stock_in_id", F.coalesce(F.col("_n"), F.lit(0)).alias("lines_deleted"))
    receipts = stock_in.join(gone.withColumnRenamed("stock_in_id", "id"), "id", "left_anti")
    lines = stock_in_items.join(gone, "stock_in_id", "left_anti")
    return report, receipts, lines


# ------------------------------------------------------------ references

# Every reference between the shop tables: child table, its key column,
# foreign-key column, parent table.
REFERENCES = [
    ("inventory", "product_id", "product_id", "products"),
    ("sales_order_items", "id", "product_id", "products"),
    ("stock_in_items", "id", "product_id", "products"),
    ("stock_out_items", "id", "product_id", "products"),
    ("stock_counts", "seq", "product_id", "products"),
    ("sales_orders", "id", "customer_id", "customers"),
    ("sales_order_items", "id", "order_id", "sales_orders"),
    ("stock_in", "id", "supplier_id", "suppliers"),
    ("stock_in_items", "id", "stock_in_id", "stock_in"),
    ("stock_out_items", "id", "stock_out_id", "stock_out"),
]


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL reference names no existing parent, over every reference."""
    parts = []
    for child, key, fk, parent in REFERENCES:
        rows = tables[child].where(F.col(fk).isNotNull()).select(F.col(key).alias("row_key"), F.col(fk).alias("fk_value"))
        parents = tables[parent].select(F.col("id").alias("fk_value"))
        # Only these can have very many rows each.
        busy = busy_keys(rows, "fk_value", "row_key") if parent in ("products", "customers") and child != "inventory" else None
        parts.append(join_busy(rows, parents, "fk_value", "row_key", "left_anti", busy)
                     .select(F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"), "row_key", "fk_value"))
    sc = tables["status_changes"].where(F.col("doc_id").isNotNull())
    targets = (tables["sales_orders"].select(F.lit("sales_order").alias("doc_type"), F.col("id").alias("doc_id"))
               .unionByName(tables["stock_in"].select(F.lit("stock_in").alias("doc_type"), F.col("id").alias("doc_id"))))
    parts.append(sc.join(targets, ["doc_type", "doc_id"], "left_anti")
                 .select(F.lit("status_changes").alias("child_table"), F.lit("doc_id").alias("fk_column"),
                         F.col("seq").alias("row_key"), F.col("doc_id").alias("fk_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
