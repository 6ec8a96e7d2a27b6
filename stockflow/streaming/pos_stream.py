"""Counter sales accepted or refused continuously against live stock.

Requests stream in, meet the static point-of-sale catalogue in a
stream-static join (price and opening stock), and are folded by
``applyInPandasWithState``, many products in one group (see
:mod:`stockflow.streaming.buckets`). The state per product is the stock left and
the last key. A request at or before the last applied ``(created_at, request_id)``
of its product is refused as ``late_or_duplicate``. The guard (a sale must fit the
stock left) makes each product's requests depend on the ones before, so the
fold walks the rows of one micro-batch; the state keeps memory
bounded by the catalogue.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockflow.session import ship_package
from stockflow.streaming.buckets import by_bucket, load_products, rows_in_order, store_products

OUTPUT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("total_price", T.DecimalType(18, 2)),
    T.StructField("stock_after", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

STATE = "product array<bigint>, stock array<bigint>, last_ts array<bigint>, last_id array<bigint>"


def _serve_bucket(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = rows_in_order(batches, ["request_id"])
    products = load_products(state)
    reasons, after = [], []
    columns = ["_product", "_ts", "request_id", "_quantity", "_stock", "_known"]
    for product, ts, request, quantity, opening, known in zip(*(rows[c].tolist() for c in columns), strict=True):
        # A product outside the catalogue has no stock.
        stock, *last = products.get(product) or (opening if known else None,)
        if last and (ts, request) <= tuple(last):
            reasons.append("late_or_duplicate")
        else:
            reason = ("unknown_product" if stock is None else "bad_quantity" if quantity < 1
                      else "insufficient_stock" if quantity > stock else None)
            stock = stock if reason else stock - quantity
            products[product] = (stock, ts, request)
            reasons.append(reason)
        after.append(stock)
    store_products(state, products)
    accepted = pd.Series([reason is None for reason in reasons])
    yield pd.DataFrame({
        "request_id": rows["request_id"], "product_id": rows["product_id"], "accepted": accepted,
        "reason": pd.Series(reasons, dtype=object), "total_price": rows["_total"].where(accepted, None),
        "stock_after": pd.array(after, dtype="Int64"), "created_at": rows["created_at"],
    })


def counter_sales_stream(requests: DataFrame, pos_products: DataFrame) -> DataFrame:
    """Stateful counter sales over a stream of ``request_id, product_id, quantity, created_at``."""
    ship_package(requests.sparkSession)
    cat = pos_products.select(F.col("id").alias("product_id"), "price", "stock")
    none = F.lit(0).cast("bigint")
    joined = requests.join(cat, "product_id", "left").select(
        "request_id", "product_id", "created_at", F.coalesce("quantity", none).alias("_quantity"),
        (F.col("price") * F.col("quantity")).cast(OUTPUT_SCHEMA["total_price"].dataType).alias("_total"),
        F.coalesce("stock", none).alias("_stock"), F.col("stock").isNotNull().alias("_known"))
    return by_bucket(joined).applyInPandasWithState(_serve_bucket, OUTPUT_SCHEMA, STATE, "append", GroupStateTimeout.NoTimeout)
