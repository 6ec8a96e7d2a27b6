"""Order and receipt status changes as one batch.

Per document the changes run in (created_at, seq) order. The status a
change meets is the stored status followed by the accepted changes before
it, and that never needs a loop: an eligible change (known document, valid
status, unique seq) is either accepted, so the status becomes its value, or
refused as a no-op, so the status already equals its value. Hence the
current status is the last eligible status before the row, and for orders
it is ``cancelled`` for good once any eligible cancellation came earlier.
Both are prefix scans, done chunk-wise so a busy document does not land in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.scan import day_chunk, prefix_scan
from stockflow.functions.text import clean_text
from stockflow.sources.tables import DOC_STATUSES

DOC_ORDER = "sales_order"
DOC_RECEIPT = "stock_in"


def duplicate_seq_flag(rows: DataFrame) -> DataFrame:
    """``_dup_seq`` is true for every row whose seq is shared by distinct rows."""
    shared = rows.groupBy("seq").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1) \
        .select("seq", F.lit(True).alias("_dup_seq"))
    return rows.join(shared, "seq", "left").withColumn("_dup_seq", F.coalesce(F.col("_dup_seq"), F.lit(False)))


def process_status_changes(changes: DataFrame, orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Verdict per distinct change row, with the normalised status and ``posts_stock``.

    Reasons, first failing wins: ``duplicate_seq``, ``unknown_document``,
    ``bad_status``, ``order_cancelled`` (an order already cancelled),
    ``no_change``. ``posts_stock`` marks accepted cancellations of orders and
    accepted completions of receipts.
    """
    rows = changes.select("seq", "doc_type", "doc_id", "status", "created_at").distinct()
    rows = duplicate_seq_flag(rows)
    docs = (orders.select(F.lit(DOC_ORDER).alias("doc_type"), F.col("id").alias("doc_id"),
                          F.col("status").alias("_stored"))
            .unionByName(receipts.select(F.lit(DOC_RECEIPT).alias("doc_type"), F.col("id").alias("doc_id"),
                                         F.col("status").alias("_stored")))
            .withColumn("_known", F.lit(True)))
    rows = rows.join(docs, ["doc_type", "doc_id"], "left")
    norm = F.lower(clean_text(F.col("status")))
    rows = rows.withColumn("_norm", norm)
    known = F.col("_known").isNotNull()
    valid = F.col("_norm").isin(*DOC_STATUSES)
    eligible = ~F.col("_dup_seq") & known & F.coalesce(valid, F.lit(False))
    rows = rows.withColumn("_eligible", eligible)
    scanned = prefix_scan(
        rows, ["doc_type", "doc_id"], ["created_at", "seq"], day_chunk("created_at"),
        sums={"_cancels_before": F.when(F.col("_eligible") & (F.col("_norm") == "cancelled"), 1).otherwise(0)},
        lasts={"_last_status": F.when(F.col("_eligible"), F.col("_norm"))},
        inclusive=False,
    )
    is_order = F.col("doc_type") == DOC_ORDER
    locked = is_order & ((F.col("_stored") == "cancelled") | (F.col("_cancels_before") > 0))
    current = F.when(locked, F.lit("cancelled")).otherwise(F.coalesce(F.col("_last_status"), F.col("_stored")))
    scanned = scanned.withColumn("_current", current)
    reason = (F.when(F.col("_dup_seq"), F.lit("duplicate_seq"))
              .when(~known, F.lit("unknown_document"))
              .when(~F.coalesce(valid, F.lit(False)), F.lit("bad_status"))
              .when(is_order & (F.col("_current") == "cancelled"), F.lit("order_cancelled"))
              .when(F.col("_norm").eqNullSafe(F.col("_current")), F.lit("no_change")))
    accepted = reason.isNull()
    posts = accepted & ((is_order & (F.col("_norm") == "cancelled"))
                        | ((F.col("doc_type") == DOC_RECEIPT) & (F.col("_norm") == "completed")))
    return scanned.select(
        "seq", "doc_type", "doc_id", F.col("status").alias("raw_status"), "created_at",
        F.col("_norm").alias("status"), accepted.alias("accepted"), reason.alias("reason"),
        posts.alias("posts_stock"),
    )


def apply_status(table: DataFrame, verdicts: DataFrame, doc_type: str,
                 completed_at: bool = False) -> DataFrame:
    """Stored documents with the status of their last accepted change.

    With ``completed_at`` (receipts), a change to ``completed`` also sets
    ``completed_at`` to the change time.
    """
    acc = verdicts.where(F.col("accepted") & (F.col("doc_type") == doc_type))
    order = F.struct("created_at", "seq")
    last = acc.groupBy(F.col("doc_id").alias("id")).agg(
        F.max_by("status", order).alias("_new_status"),
        F.max_by(F.when(F.col("status") == "completed", F.col("created_at")),
                 F.when(F.col("status") == "completed", order)).alias("_done_at"))
    j = table.join(last, "id", "left")
    cols = []
    for c in table.columns:
        if c == "status":
            cols.append(F.coalesce(F.col("_new_status"), F.col("status")).alias("status"))
        elif c == "completed_at" and completed_at:
            cols.append(F.coalesce(F.col("_done_at"), F.col("completed_at")).alias("completed_at"))
        else:
            cols.append(F.col(c))
    return j.select(*cols)
