"""Jobs that turn the shop's documents into stock movements and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import ledger as lg
from stockflow.operators.status import process_status_changes as status_verdicts
from stockflow.sources.tables import Tables


def _status(t: Tables) -> DataFrame:
    return status_verdicts(t.status_changes, t.sales_orders, t.stock_in)


def process_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _status(Tables(spark, data_dir))


def movements_of(t: Tables, known_only: bool = True) -> DataFrame:
    """All movements in the tables; those of unknown products only if ``known_only`` is off."""
    counts = lg.stock_count_verdicts(t.stock_counts, t.products)
    return lg.stock_movements(t.sales_orders, t.sales_order_items, _status(t), t.stock_in_items,
                              t.stock_out, t.stock_out_items, counts, t.products if known_only else None)


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements_of(Tables(spark, data_dir))


def ledger_of(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(ledger rows, rejected movements) of every movement in the tables."""
    moves = lg.drop_document_notes(movements_of(t, known_only=False))
    posted, rejected = lg.post_movements(moves, t.inventory, t.products)
    return lg.add_document_notes(lg.ledger_rows(posted)), lg.add_document_notes(rejected)


def rebuild_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger, _ = ledger_of(Tables(spark, data_dir))
    return ledger.select("kind", "event_id", "line_id", "product_id", "change_type", "quantity", "quantity_change",
                         "before_quantity", "after_quantity", "created_at")


def close_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lg.close_movements(movements_of(t), t.inventory)


def daily_low_stock_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.low_stock_alert(close_inventory(spark, data_dir), Tables(spark, data_dir).products)


def inventory_log_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    ledger, _ = ledger_of(t)
    return lg.inventory_log_view(ledger, t.products)


def recent_inventory_logs(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    return lg.newest_logs(inventory_log_view(spark, data_dir), limit=limit)


def filter_inventory_logs(spark: SparkSession, data_dir: str, start: str | None = "2025-03-01",
                          end: str | None = "2025-03-31", limit: int = 1000) -> DataFrame:
    return lg.newest_logs(inventory_log_view(spark, data_dir), start, end, limit)


def apply_stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-takes alone, as absolute resets chained per product."""
    t = Tables(spark, data_dir)
    moves = lg.stock_take_movements(lg.stock_count_verdicts(t.stock_counts, t.products))
    posted, _ = lg.post_movements(moves, t.inventory)
    return posted.select(F.col("event_id").alias("seq"), "product_id", "before_quantity", "after_quantity",
                         "quantity_change", "notes", "created_at")


def post_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale line lowers stock once; lines of products without stock rows are rejected."""
    t = Tables(spark, data_dir)
    posted, _ = lg.post_movements(lg.sale_movements(t.sales_orders, t.sales_order_items), t.inventory)
    return posted.select("line_id", F.col("event_id").alias("order_id"), "product_id",
                         (-F.col("delta")).alias("quantity"), "before_quantity", "after_quantity",
                         "quantity_change", "notes")


def cancel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted cancellations return their lines to stock once."""
    t = Tables(spark, data_dir)
    posted, _ = lg.post_movements(lg.cancellation_movements(_status(t), t.sales_order_items), t.inventory)
    return posted.select(F.col("event_id").alias("seq"), "line_id", F.col("reference_id").alias("order_id"),
                         "product_id", F.col("after_quantity").alias("quantity"), "before_quantity",
                         "after_quantity", "quantity_change", "notes")


def receive_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts changed to completed add their lines, creating missing stock rows."""
    t = Tables(spark, data_dir)
    moves = lg.receipt_movements(_status(t), t.stock_in_items) \
        .join(t.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    posted, _ = lg.post_movements(moves, t.inventory)
    return posted.select(F.col("event_id").alias("seq"), "line_id", F.col("reference_id").alias("stock_in_id"),
                         "product_id", F.col("delta").alias("quantity"), "before_quantity", "after_quantity",
                         "quantity_change", "notes")


def post_stock_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods issues lower stock with chained balances; stock may go negative."""
    t = Tables(spark, data_dir)
    posted, _ = lg.post_movements(lg.issue_movements(t.stock_out, t.stock_out_items), t.inventory)
    reasons = t.stock_out.select(F.col("id").alias("stock_out_id"), "reason")
    return (posted.withColumnRenamed("event_id", "stock_out_id").join(reasons, "stock_out_id", "left")
            .select("line_id", "stock_out_id", "product_id", "reason", (-F.col("delta")).alias("quantity"),
                    "before_quantity", "after_quantity", "quantity_change"))
