"""Plan shape: no row-at-a-time Python, no single-partition windows over facts, pruned scans."""

import contextlib
import io

import pytest

from stockflow.plans import ledger, lookups, stock_views


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    stock_views.inventory_status, lookups.validate_orders, lookups.stock_shortfalls,
    ledger.rebuild_stock_ledger, ledger.process_status_changes, ledger.close_inventory,
])
def test_no_python_rows_and_no_single_partition(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_top_n_is_take_ordered(spark, small_dir):
    plan = _plan(ledger.recent_inventory_logs(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(lookups.list_suppliers(spark, small_dir))
    read_schema = [ln for ln in plan.splitlines() if "ReadSchema" in ln]
    assert read_schema and all("updated_at" not in ln for ln in read_schema)
    plan = _plan(stock_views.inventory_status_fixed(spark, small_dir))
    assert all("barcode" not in ln for ln in plan.splitlines() if "ReadSchema" in ln)
