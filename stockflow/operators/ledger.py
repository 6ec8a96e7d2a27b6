"""The stock ledger: movements from five writers, balances and closing stock.

Sales, cancellations, goods receipts, goods issues and stock-takes all
become rows of one movement table. A movement is a signed change (``delta``)
or an absolute reset (``set_to``, a stock-take). Per product the movements
run in ledger order ``(created_at, kind rank, event_id, line_id)`` from the
opening stock in ``inventory``; balances come from the chunked prefix scan
in :mod:`stockflow.functions.scan`, over chunks of a bounded number of rows, so
the best-selling product is spread over many tasks, even if it sold on one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.labels import (
    CHANGE_TYPE_LABELS, DEFAULT_MAX_STOCK, DEFAULT_MIN_STOCK, REFERENCE_TYPE_LABELS, decode,
)
from stockflow.functions.order import CHUNK_BIT
from stockflow.functions.scan import running_balances
from stockflow.functions.text import clean_text, is_blank
from stockflow.operators.status import DOC_ORDER, DOC_RECEIPT, duplicate_seq_flag
from stockflow.session import StagedTables

# Movement kinds with their rank in the ledger order, ledger change type and
# reference type.
KINDS = {
    "sale": (1, "sale", "sales_order"),
    "cancellation": (2, "adjustment", "sales_order"),
    "receipt": (3, "in", "stock_in"),
    "issue": (4, "out", "stock_out"),
    "stock_take": (5, "adjustment", "adjustment"),
}

MOVEMENT_COLUMNS = ["kind", "event_id", "line_id", "product_id", "delta", "set_to", "reference_id", "notes",
                    "created_at"]
LEDGER_ORDER = ["created_at", "_kind_rank", "event_id", "line_id"]


def _lookup(kind_col: Column, index: int) -> Column:
    m = F.create_map(*[x for k, v in KINDS.items() for x in (F.lit(k), F.lit(v[index]))])
    return F.element_at(m, kind_col)


def kind_rank(kind_col: Column) -> Column:
    return _lookup(kind_col, 0)


def change_type(kind_col: Column) -> Column:
    return _lookup(kind_col, 1)


def reference_type(kind_col: Column) -> Column:
    return _lookup(kind_col, 2)


# Notes of movements that come from documents. A stock-take has a note of its own.
DOCUMENT_NOTES = {"sale": "销售订单 #%d", "cancellation": "订单 #%d 已取消", "receipt": "入库单 #%d", "issue": "出库单 #%d"}


def _note(kind: str, ref: Column) -> Column:
    return F.format_string(DOCUMENT_NOTES[kind], ref)


def drop_document_notes(movements: DataFrame) -> DataFrame:
    """Movements without the notes that :func:`add_document_notes` can write again, so that they are not moved about."""
    return movements.withColumn("notes", F.when(F.col("kind") == "stock_take", F.col("notes")))


def add_document_notes(rows: DataFrame) -> DataFrame:
    """Movements or ledger rows with the notes of their documents."""
    notes = F.when(F.col("kind") == "stock_take", F.col("notes"))
    for kind in DOCUMENT_NOTES:
        notes = notes.when(F.col("kind") == kind, _note(kind, F.col("reference_id")))
    return rows.withColumn("notes", notes)


def _sold_lines(items: DataFrame) -> DataFrame:
    """Order lines with quantity > 0.

    Sales and cancellations both start from exactly these columns, so Spark deals the lines by order only once.
    """
    return items.where(F.col("quantity") > 0).select("id", "order_id", F.col("product_id").alias("_product"), "quantity")


# -------------------------------------------------------------- movements

def sale_movements(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each line with quantity > 0 of an existing order lowers stock at the order time."""
    o = orders.select(F.col("id").alias("order_id"), F.col("created_at"))
    return (_sold_lines(items).join(o, "order_id", "inner")
            .select(F.lit("sale").alias("kind"), F.col("order_id").alias("event_id"), F.col("id").alias("line_id"),
                    F.col("_product").alias("product_id"), (-F.col("quantity")).alias("delta"), F.lit(None).cast("bigint").alias("set_to"),
                    F.col("order_id").alias("reference_id"), _note("sale", F.col("order_id")).alias("notes"),
                    "created_at"))


def _posted_changes(verdicts: DataFrame, doc_type: str) -> DataFrame:
    return (verdicts.where(F.col("posts_stock") & (F.col("doc_type") == doc_type))
            .select(F.col("doc_id"), F.col("seq").alias("event_id"), "created_at"))


def cancellation_movements(verdicts: DataFrame, items: DataFrame) -> DataFrame:
    """Lines with quantity > 0 of orders whose cancellation was accepted go back to stock."""
    ch = _posted_changes(verdicts, DOC_ORDER)
    return (_sold_lines(items).join(ch, F.col("order_id") == F.col("doc_id"), "inner")
            .select(F.lit("cancellation").alias("kind"), "event_id", F.col("id").alias("line_id"), F.col("_product").alias("product_id"),
                    F.col("quantity").alias("delta"), F.lit(None).cast("bigint").alias("set_to"),
                    F.col("order_id").alias("reference_id"),
                    _note("cancellation", F.col("order_id")).alias("notes"), "created_at"))


def receipt_movements(verdicts: DataFrame, receipt_items: DataFrame) -> DataFrame:
    """Lines with quantity > 0 of receipts changed to completed are added to stock."""
    ch = _posted_changes(verdicts, DOC_RECEIPT)
    return (receipt_items.where(F.col("quantity") > 0)
            .join(ch, receipt_items["stock_in_id"] == ch["doc_id"], "inner")
            .select(F.lit("receipt").alias("kind"), "event_id", F.col("id").alias("line_id"), "product_id",
                    F.col("quantity").alias("delta"), F.lit(None).cast("bigint").alias("set_to"),
                    F.col("stock_in_id").alias("reference_id"),
                    _note("receipt", F.col("stock_in_id")).alias("notes"), "created_at"))


def issue_movements(issues: DataFrame, issue_items: DataFrame) -> DataFrame:
    """Lines with quantity > 0 of an existing goods issue lower stock at the issue time."""
    h = issues.select(F.col("id").alias("stock_out_id"), "created_at")
    return (issue_items.where(F.col("quantity") > 0).join(h, "stock_out_id", "inner")
            .select(F.lit("issue").alias("kind"), F.col("stock_out_id").alias("event_id"),
                    F.col("id").alias("line_id"), "product_id", (-F.col("quantity")).alias("delta"),
                    F.lit(None).cast("bigint").alias("set_to"), F.col("stock_out_id").alias("reference_id"),
                    _note("issue", F.col("stock_out_id")).alias("notes"), "created_at"))


def stock_count_verdicts(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Verdict per distinct stock-take row; accepted rows carry the trimmed note.

    Reasons, first failing wins: ``duplicate_seq``, ``unknown_product``,
    ``bad_quantity`` (NULL or negative) and ``missing_note``.
    """
    rows = duplicate_seq_flag(counts.select("seq", "product_id", "quantity", "notes", "created_at").distinct())
    known = products.select(F.col("id").alias("product_id")).distinct().withColumn("_known", F.lit(True))
    rows = rows.join(known, "product_id", "left")
    reason = (F.when(F.col("_dup_seq"), F.lit("duplicate_seq"))
              .when(F.col("_known").isNull(), F.lit("unknown_product"))
              .when(F.col("quantity").isNull() | (F.col("quantity") < 0), F.lit("bad_quantity"))
              .when(is_blank(F.col("notes")), F.lit("missing_note")))
    return rows.select("seq", "product_id", "quantity", clean_text(F.col("notes")).alias("notes"), "created_at",
                       reason.isNull().alias("accepted"), reason.alias("reason"))


def stock_take_movements(count_verdicts: DataFrame) -> DataFrame:
    return (count_verdicts.where("accepted")
            .select(F.lit("stock_take").alias("kind"), F.col("seq").alias("event_id"),
                    F.lit(0).cast("bigint").alias("line_id"), "product_id",
                    F.lit(None).cast("bigint").alias("delta"), F.col("quantity").alias("set_to"),
                    F.lit(None).cast("bigint").alias("reference_id"), "notes", "created_at"))


def stock_movements(orders: DataFrame, items: DataFrame, status_verdicts: DataFrame, receipt_items: DataFrame,
                    issues: DataFrame, issue_items: DataFrame, count_verdicts: DataFrame,
                    products: DataFrame | None) -> DataFrame:
    """All five writers in one movement table; movements of unknown products give no row.

    Without ``products`` they stay, for :func:`post_movements` to leave out.
    """
    parts = [
        sale_movements(orders, items),
        cancellation_movements(status_verdicts, items),
        receipt_movements(status_verdicts, receipt_items),
        issue_movements(issues, issue_items),
        stock_take_movements(count_verdicts),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if products is None:
        return out.select(*MOVEMENT_COLUMNS)
    known = products.select(F.col("id").alias("product_id"))
    return out.join(known, "product_id", "left_semi").select(*MOVEMENT_COLUMNS)


# ------------------------------------------------------------- balances

def _with_opening(movements: DataFrame, inventory: DataFrame) -> DataFrame:
    """Movements with their product's opening stock, and ``_ok``: whether a stock row exists by then."""
    m = movements.withColumn("_kind_rank", kind_rank(F.col("kind")))
    inv = inventory.select("product_id", F.col("quantity").alias("_opening"), F.lit(True).alias("_has_row"))
    m = m.join(inv, "product_id", "left")
    key = F.struct(*LEDGER_ORDER)
    starts = (m.where(F.col("_has_row").isNull() & F.col("kind").isin("receipt", "stock_take"))
              .groupBy("product_id").agg(F.min(key).alias("_start")))
    m = m.join(starts, "product_id", "left")
    ok = F.col("_has_row").isNotNull() | (F.col("_start").isNotNull() & (key >= F.col("_start")))
    return m.withColumns({"_ok": ok, "_opening": F.coalesce("_opening", F.lit(0))})


def _history_cuts(movements: DataFrame, chunk_bits: int) -> DataFrame:
    """Ledger keys, ascending, that cut the histories of very busy products into chunks of about ``2 ** chunk_bits`` rows.

    They are found in a fixed share of all movements, chosen by line (stock-takes have
    none), about 64 from each chunk. Products with a single chunk have no row.
    """
    own = F.when(F.col("kind") == "stock_take", F.col("event_id")).otherwise(F.col("line_id"))
    chosen = F.pmod(F.xxhash64(own), F.lit(1 << max(0, chunk_bits - 6))) == 0
    found = movements.where(chosen).groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct(*LEDGER_ORDER))).alias("_keys"))
    step = min(64, 1 << chunk_bits)
    cuts = F.filter("_keys", lambda _, i: i % step == step - 1)
    return found.where(F.size("_keys") > step).select("product_id", cuts.alias("_cuts"))


def balance_movements(movements: DataFrame, inventory: DataFrame, products: DataFrame | None = None, chunk_bits: int = CHUNK_BIT) -> DataFrame:
    """Movements with their balances, and ``_ok``: whether they are posted, as told in :func:`post_movements`.

    All that is known of a product is joined by product and chunk, as balances are
    computed, so the movements are dealt only once. Few products have more than one chunk.
    """
    m = movements.withColumn("_kind_rank", kind_rank(F.col("kind")))
    key = F.struct(*LEDGER_ORDER)
    starts = m.where(F.col("kind").isin("receipt", "stock_take")).groupBy("product_id").agg(F.min(key).alias("_start"))
    held = inventory.select("product_id", F.col("quantity").alias("_opening"), F.lit(True).alias("_has_row"))
    if products is None:
        held = held.join(starts, "product_id", "full_outer")
    else:
        known = products.select(F.col("id").alias("product_id")).distinct()
        held = known.join(held, "product_id", "left").join(starts, "product_id", "left")
    cuts = F.broadcast(StagedTables(movements.sparkSession, "cuts").write(_history_cuts(m, chunk_bits)))
    last_chunk = F.coalesce(F.when(F.col("_cuts").isNotNull(), F.size("_cuts")), F.lit(0))
    held = held.join(cuts, "product_id", "left").withColumn("_chunk", F.explode(F.sequence(F.lit(0), last_chunk))).drop("_cuts")

    def with_stock(rows: DataFrame) -> DataFrame:
        chunk = F.when(F.col("_cuts").isNotNull(), F.size(F.filter("_cuts", lambda cut: cut <= key))).otherwise(F.lit(0))
        rows = rows.join(cuts, "product_id", "left").withColumn("_chunk", chunk).drop("_cuts").repartition("product_id", "_chunk")
        rows = rows.join(held, ["product_id", "_chunk"], "left" if products is None else "inner")
        ok = F.col("_has_row").isNotNull() | (F.col("_start").isNotNull() & (key >= F.col("_start")))
        return rows.withColumn("_ok", ok)

    busy = m.join(cuts.select("product_id"), "product_id", "left_semi")
    balanced = running_balances(
        with_stock(m), ["product_id"], LEDGER_ORDER, F.col("_chunk"), F.when(F.col("_ok"), F.col("delta")), F.when(F.col("_ok"), F.col("set_to")),
        F.coalesce("_opening", F.lit(0)), cut=with_stock(busy))
    balanced = balanced.withColumn("quantity_change", F.col("after_quantity") - F.col("before_quantity"))
    return balanced.drop("_has_row", "_start", "_opening", "_chunk")


def split_posted(balanced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posted and rejected rows of :func:`balance_movements`."""
    columns = [c for c in MOVEMENT_COLUMNS if c in balanced.columns]
    rejected = balanced.where(~F.col("_ok")).select(*columns, F.lit("no_inventory_row").alias("reason"))
    return balanced.where("_ok").drop("_ok"), rejected


def post_movements(movements: DataFrame, inventory: DataFrame, products: DataFrame | None = None,
                   chunk_bits: int = CHUNK_BIT) -> tuple[DataFrame, DataFrame]:
    """Chain balances per product; returns (posted rows, rejected rows).

    Opening stock is ``inventory.quantity``. A product without an inventory
    row opens at 0 with its first receipt or stock-take; its sale,
    cancellation and issue movements before that are rejected
    (``no_inventory_row``) and change nothing. Posted rows gain
    ``before_quantity``, ``after_quantity`` and ``quantity_change``. With
    ``products``, movements of products that aren't there give no row.

    Histories are balanced in chunks of about ``2 ** chunk_bits`` rows.
    """
    return split_posted(balance_movements(movements, inventory, products, chunk_bits))


def ledger_rows(posted: DataFrame) -> DataFrame:
    """Posted movements in the ledger's shape: balances first, then reference and notes."""
    qty = F.when(F.col("kind").isin("cancellation", "stock_take"), F.col("after_quantity")).otherwise(
        F.abs(F.col("delta")))
    return posted.select(
        "kind", "event_id", "line_id", "product_id", change_type(F.col("kind")).alias("change_type"),
        qty.alias("quantity"), "quantity_change", "before_quantity", "after_quantity", "created_at",
        reference_type(F.col("kind")).alias("reference_type"), "reference_id", "notes",
    )


def close_inventory(ledger: DataFrame, inventory: DataFrame) -> DataFrame:
    """Closing stock per product after the ledger; untouched rows stay as stored.

    The last movement per product is a ``max_by`` on the ledger order, a
    partial-then-final aggregate that a hot product cannot skew.
    """
    key = F.struct("created_at", kind_rank(F.col("kind")), "event_id", "line_id")
    last = ledger.groupBy("product_id").agg(F.max_by("after_quantity", key).alias("_q"), F.max("created_at").alias("_at"))
    return _closing_rows(last, inventory)


def close_movements(movements: DataFrame, inventory: DataFrame) -> DataFrame:
    """Closing stock as by :func:`close_inventory`, from movements that have no balances yet.

    A product closes at its last stock-take, or else its opening stock, plus all later
    changes. Both are aggregates, so no movement needs its own balance.
    """
    rows = _with_opening(movements, inventory).where("_ok").withColumn("_key", F.struct(*LEDGER_ORDER))
    takes = rows.where("set_to is not null").groupBy("product_id").agg(
        F.max("_key").alias("_take"), F.max_by("set_to", "_key").alias("_counted"))
    later = F.col("_take").isNull() | (F.col("_key") > F.col("_take"))
    last = rows.join(takes, "product_id", "left").groupBy("product_id").agg(
        (F.coalesce(F.max("_counted"), F.max("_opening")) + F.sum(F.when(later, F.coalesce("delta", F.lit(0))).otherwise(0))).alias("_q"),
        F.max("created_at").alias("_at"))
    return _closing_rows(last, inventory)


def _closing_rows(last: DataFrame, inventory: DataFrame) -> DataFrame:
    """Inventory after the ledger, from each moved product's closing stock ``_q`` and last time ``_at``."""
    last = last.withColumn("_posted", F.lit(True))
    inv = inventory.select("product_id", "quantity", "min_stock_level", "max_stock_level", "last_updated")
    j = inv.join(last, "product_id", "full_outer")
    has_row = F.col("quantity").isNotNull()
    return j.select(
        "product_id",
        F.coalesce(F.col("_q"), F.col("quantity")).alias("quantity"),
        F.when(has_row, F.col("min_stock_level")).otherwise(F.lit(DEFAULT_MIN_STOCK).cast("bigint")).alias("min_stock_level"),
        F.when(has_row, F.col("max_stock_level")).otherwise(F.lit(DEFAULT_MAX_STOCK).cast("bigint")).alias("max_stock_level"),
        # A posted movement sets the time even where it has none itself.
        F.when(F.col("_posted"), F.col("_at")).otherwise(F.col("last_updated")).alias("last_updated"),
    )


def low_stock_alert(closing: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose closing stock (0 without a row) is at or below the minimum, lowest first."""
    c = closing.select("product_id", F.col("quantity").alias("_q"), F.col("min_stock_level").alias("_min"))
    j = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category") \
        .join(c, "product_id", "left")
    q = F.coalesce(F.col("_q"), F.lit(0))
    lo = F.coalesce(F.col("_min"), F.lit(DEFAULT_MIN_STOCK))
    return (j.where(q <= lo)
            .select("product_id", "product_name", "category", q.alias("closing_quantity"),
                    lo.alias("min_stock_level"), (lo - q).alias("shortfall"))
            .orderBy("closing_quantity", "product_id"))


def inventory_log_view(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Ledger rows with product names and both type codes decoded to labels."""
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return ledger.join(p, "product_id", "inner").select(
        "kind", "event_id", "line_id", "created_at", "product_id", "product_name",
        decode(F.col("change_type"), CHANGE_TYPE_LABELS).alias("change_type"),
        "quantity", "before_quantity", "after_quantity",
        decode(F.col("reference_type"), REFERENCE_TYPE_LABELS).alias("reference_type"),
        "reference_id", "notes",
    )


def newest_logs(log_view: DataFrame, start: str | None = None, end: str | None = None,
                limit: int = 1000) -> DataFrame:
    """Newest ``limit`` log rows, optionally within calendar dates (both inclusive).

    The date bounds become timestamp bounds (``>= start 00:00`` and ``< end+1
    00:00``) so they push down to a stored, month-partitioned ledger. The
    top-n is a ``TakeOrderedAndProject``: each task keeps ``limit`` rows.
    """
    rows = log_view
    if start is not None:
        rows = rows.where(F.col("created_at") >= F.lit(start).cast("date").cast("timestamp_ntz"))
    if end is not None:
        rows = rows.where(F.col("created_at") < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz"))
    order = [F.col("created_at").desc(), kind_rank(F.col("kind")).desc(), F.col("event_id").desc(),
             F.col("line_id").desc()]
    return rows.orderBy(*order).limit(limit)
