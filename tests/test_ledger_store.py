"""A ledger posted in parts equals the one rebuilt at once."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stockflow.operators import ledger as lg
from stockflow.plans import ledger, stored_ledger
from stockflow.plans.stored_ledger import LedgerStore
from stockflow.sources.tables import Tables

CUT = datetime(2025, 12, 1)


def files(folder):
    return {os.path.join(d, x): os.path.getmtime(os.path.join(d, x)) for d, _, names in os.walk(folder) for x in names if x.endswith(".parquet")}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_parts_make_the_whole_ledger(spark, request, folder):
    folder = request.getfixturevalue(folder)
    location = tempfile.mkdtemp(prefix="stockflow-store-") + "/store"
    new = stored_ledger.extend_stored_ledger(spark, folder, location=location)
    store, t = LedgerStore(spark, location), Tables(spark, folder)
    rebuilt, rejected = ledger.ledger_of(t)
    rows = store.rows().select(*rebuilt.columns)
    assert rows.count() == rebuilt.count()
    assert rows.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(rows).isEmpty()
    expected = lg.inventory_log_view(rebuilt.where(F.col("created_at") >= F.lit(CUT).cast("timestamp_ntz")), t.products)
    assert new.columns == expected.columns and new.exceptAll(expected).isEmpty() and new.count() == expected.count()
    assert spark.read.parquet(f"{location}/rejected").count() == rejected.count()
    closing = lg.close_inventory(rebuilt, t.inventory)
    assert store.stock().select(*closing.columns).exceptAll(closing).isEmpty()


def test_earlier_months_stay_and_log_screens_read_the_store(spark, small_dir):
    location = tempfile.mkdtemp(prefix="stockflow-store-") + "/store"
    t = Tables(spark, small_dir)
    moves = ledger.movements_of(t)
    late = F.coalesce(F.col("created_at") >= F.lit(CUT).cast("timestamp_ntz"), F.lit(False))
    store = LedgerStore(spark, location)
    with pytest.raises(ValueError):
        store.post(moves.where(late))
    assert store.post(moves.where(~late), t.inventory) == 1
    before = files(location)
    assert store.post(moves.where(late)) == 2
    after = files(location)
    assert before.items() <= after.items()
    assert all("month=2025-12" in x for x in after.keys() - before.keys() if "/ledger/" in x)

    recent = stored_ledger.recent_stored_logs(store, t.products)
    assert [tuple(r) for r in recent.collect()] == [tuple(r) for r in ledger.recent_inventory_logs(spark, small_dir).collect()]
    march = stored_ledger.filter_stored_logs(store, t.products, "2025-03-01", "2025-03-31")
    assert [tuple(r) for r in march.collect()] == [tuple(r) for r in ledger.filter_inventory_logs(spark, small_dir).collect()]
    # Other months aren't opened.
    opened = {os.path.dirname(x).split("month=")[1] for x in store.rows(datetime(2025, 3, 1), datetime(2025, 3, 31)).inputFiles() if "month=" in x}
    plan = store.rows(datetime(2025, 3, 1), datetime(2025, 3, 31))._jdf.queryExecution().executedPlan().toString()
    assert opened and "PartitionFilters: [isnotnull(month" in plan


def test_rows_of_a_broken_posting_are_not_read(spark, small_dir):
    location = tempfile.mkdtemp(prefix="stockflow-store-") + "/store"
    t = Tables(spark, small_dir)
    store, moves = LedgerStore(spark, location), ledger.movements_of(t).where("kind = 'issue'")
    store.post(moves.limit(20), t.inventory)
    # Made up for the test: a posting that ended before its stock was stored.
    row = spark.read.parquet(f"{location}/ledger").limit(1).withColumn("posting", F.lit(2))
    row.write.mode("append").partitionBy("month").parquet(f"{location}/ledger")
    count = store.rows().count()
    assert count == spark.read.parquet(f"{location}/ledger").count() - 1
    assert store.post(moves.limit(0)) == 3 and store.rows().count() == count
