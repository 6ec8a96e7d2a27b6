"""Stock classification rules and the shop's Chinese display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default stock limits when an inventory row has none, or when a row is new.
DEFAULT_MIN_STOCK = 10
DEFAULT_MAX_STOCK = 100

# Status labels of the application's default view: low, excess, enough.
STATUS_LOW = "不足"
STATUS_EXCESS = "过多"
STATUS_ENOUGH = "充足"

# Labels of the migration script's detailed view: low, excess, normal.
DETAILED_LOW = "库存不足"
DETAILED_EXCESS = "库存过多"
DETAILED_NORMAL = "库存正常"

# Labels of the dump's fixed-threshold view: out of stock, low, enough.
FIXED_OUT = "缺货"
FIXED_LOW = "库存不足"
FIXED_ENOUGH = "库存充足"
FIXED_LOW_BELOW = 10

# Ledger change types and their labels: in, out, adjustment, sale.
CHANGE_TYPE_LABELS = {"in": "入库", "out": "出库", "adjustment": "调整", "sale": "销售"}

# Ledger reference types and their labels: receipt, issue, stock adjustment, sales order.
REFERENCE_TYPE_LABELS = {
    "stock_in": "入库单",
    "stock_out": "出库单",
    "adjustment": "库存调整",
    "sales_order": "销售订单",
}

# CSV header of the inventory report: product id, product name, price,
# category, current stock, stock status.
REPORT_HEADER = ["商品ID", "商品名称", "价格", "分类", "当前库存", "库存状态"]


def classify_stock(qty: Column, min_level: Column, max_level: Column,
                   labels: tuple[str, str, str] = (STATUS_LOW, STATUS_EXCESS, STATUS_ENOUGH)) -> Column:
    """Low if ``qty <= min``, else excess if ``qty >= max``, else enough.

    NULL limits fall back to 10 and 100, so low wins when limits overlap.
    """
    low, excess, enough = labels
    lo = F.coalesce(min_level, F.lit(DEFAULT_MIN_STOCK))
    hi = F.coalesce(max_level, F.lit(DEFAULT_MAX_STOCK))
    return F.when(qty <= lo, F.lit(low)).when(qty >= hi, F.lit(excess)).otherwise(F.lit(enough))


def classify_fixed(qty: Column) -> Column:
    """Fixed thresholds: out at 0, low below 10 (negative included), else enough."""
    return (F.when(qty == 0, F.lit(FIXED_OUT))
            .when(qty < FIXED_LOW_BELOW, F.lit(FIXED_LOW))
            .otherwise(F.lit(FIXED_ENOUGH)))


def decode(col: Column, mapping: dict[str, str]) -> Column:
    """Code to label through a literal map; unknown codes pass through."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, col), col)
