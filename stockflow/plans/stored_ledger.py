"""Jobs over a stock ledger that is stored and extended instead of rebuilt."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import ledger as lg
from stockflow.plans.ledger import movements_of
from stockflow.session import StagedTables, new_work_dir
from stockflow.sources.ledger_store import LedgerStore
from stockflow.sources.tables import Tables

NEWEST_MONTH = datetime(2025, 12, 1)


def extend_stored_ledger(spark: SparkSession, data_dir: str, since: datetime = NEWEST_MONTH, location: str | None = None) -> DataFrame:
    """Post the movements from ``since`` on to a stored ledger and show them as the log screen does.

    A store that is still empty first gets everything before ``since``. Without a
    ``location`` the store lies in the shared work folder.
    """
    t = Tables(spark, data_dir)
    store = LedgerStore(spark, location or new_work_dir(spark, "ledger"))
    # Stored, since both postings and each of their steps read them.
    moves = StagedTables(spark, "movements").write(movements_of(t))
    is_new = F.coalesce(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"), F.lit(False))
    if not store.postings():
        store.post(moves.where(~is_new), t.inventory)
    store.post(moves.where(is_new))
    return lg.inventory_log_view(store.rows(start=since), t.products)


def filter_stored_logs(store: LedgerStore, products: DataFrame, first_day: str, last_day: str, limit: int = 1000) -> DataFrame:
    """The newest log rows between two calendar days, both included."""
    start, end = datetime.fromisoformat(first_day), datetime.fromisoformat(last_day) + timedelta(days=1)
    return lg.newest_logs(lg.inventory_log_view(store.rows(start, end), products), first_day, last_day, limit)


def recent_stored_logs(store: LedgerStore, products: DataFrame, limit: int = 1000) -> DataFrame:
    """The newest log rows, read from the newest months only."""
    return lg.newest_logs(lg.inventory_log_view(store.newest(limit), products), limit=limit)
