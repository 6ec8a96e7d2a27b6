"""Reports for the shop's management: sales, stock, purchases, baskets and order sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.labels import DEFAULT_MAX_STOCK, DEFAULT_MIN_STOCK
from stockflow.functions.lookup import busy_keys, join_busy
from stockflow.functions.money import format_money
from stockflow.functions.scan import BUSY_ROWS, busy_day_chunk, day_chunk, prefix_scan
from stockflow.functions.text import clean_text, fold_key
from stockflow.operators.ledger import KINDS, LEDGER_ORDER, kind_rank

AMOUNT = "decimal(38,2)"
# Order lines whose baskets one task pairs.
BASKET_LINES = 1 << 20
SHEET_LINES = ("array<struct<product_id:bigint,product_name:string,price:decimal(10,2),"
               "quantity:bigint,subtotal:decimal(10,2)>>")


def _month(ts: str) -> Column:
    return F.trunc(F.to_date(ts), "month")


def product_categories(products: DataFrame) -> DataFrame:
    """``product_id`` and ``category``, one spelling for categories that differ in case, accents or padding.

    The spelling is that of the lowest product id; blank categories are NULL.
    """
    rows = products.select(F.col("id").alias("product_id"), F.nullif(clean_text("category"), F.lit("")).alias("_label"))
    rows = rows.withColumn("_key", fold_key(F.col("_label")))
    spelled = rows.where("_key is not null").groupBy("_key").agg(F.min_by("_label", "product_id").alias("category"))
    return rows.join(spelled, "_key", "left").select("product_id", "category")


def monthly_sales(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units, revenue, cost and margin of completed sales per month and category.

    Lines are summed per order and category first, so that counting orders
    needs no distinct count and a busy month is never one task.
    """
    done = orders.where("status = 'completed'").select(F.col("id").alias("order_id"), _month("created_at").alias("month"))
    costs = products.select(F.col("id").alias("product_id"), F.coalesce("cost", F.lit(0).cast("decimal(10,2)")).alias("_cost"))
    goods = costs.join(product_categories(products), "product_id")
    sold = items.where("quantity > 0").join(done, "order_id")
    lines = join_busy(sold, goods, "product_id", "id", busy=busy_keys(items, "product_id", "id"))
    per_order = lines.groupBy("order_id", "month", "category").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"), F.sum(F.col("quantity") * F.col("_cost")).alias("cost"))
    sums = per_order.groupBy("month", "category").agg(
        F.count("*").alias("orders"), F.sum("units").alias("units"),
        *[F.sum(c).cast(AMOUNT).alias(c) for c in ("revenue", "cost")])
    return sums.withColumn("margin", (F.col("revenue") - F.col("cost")).cast(AMOUNT))


def monthly_statement(posted: DataFrame) -> DataFrame:
    """Opening stock, change by kind of movement and closing stock per product and month.

    ``posted`` holds posted movements with their balances. Movements without a
    time make up a month of their own, NULL, ahead of the others.
    """
    order = F.struct("created_at", kind_rank(F.col("kind")), "event_id", "line_id")
    change = F.col("after_quantity") - F.col("before_quantity")
    names = dict(zip(KINDS, ("sales", "cancellations", "receipts", "issues", "stock_takes"), strict=True))
    sums = [F.sum(F.when(F.col("kind") == kind, change).otherwise(0)).alias(name) for kind, name in names.items()]
    return posted.groupBy("product_id", _month("created_at").alias("month")).agg(
        F.min_by("before_quantity", order).alias("opening"), *sums, F.max_by("after_quantity", order).alias("closing"))


def value_stock(closing: DataFrame, receipts: DataFrame, receipt_items: DataFrame, products: DataFrame) -> DataFrame:
    """Closing stock at purchase cost, first in first out.

    What is left counts as the latest received. A receipt gives what closing
    stock exceeds all later receipts by, at most its own quantity. Units beyond
    all receipts are valued at the catalogue's cost. ``receipts`` are receipt movements.
    """
    costs = receipt_items.select(F.col("id").alias("line_id"), "cost_price")
    layers = receipts.join(costs, "line_id").select("product_id", "created_at", "event_id", "line_id", "delta", "cost_price")
    layers = prefix_scan(layers, ["product_id"], ["created_at", "event_id", "line_id"], day_chunk("created_at"),
                         sums={"_so_far": F.col("delta")})
    stock = closing.select("product_id", "quantity")
    totals = receipts.groupBy("product_id").agg(F.sum("delta").alias("_received"))
    wanted = stock.where("quantity > 0").join(totals, "product_id")
    later = F.col("_received") - F.col("_so_far")
    used = F.greatest(F.lit(0), F.least(F.col("delta"), F.col("quantity") - later))
    filled = layers.join(wanted, "product_id").withColumn("_used", used).where("_used > 0").groupBy("product_id").agg(
        F.sum("_used").alias("_units"), F.sum(F.col("_used") * F.col("cost_price")).alias("_value"))
    known = products.select(F.col("id").alias("product_id"), "cost")
    units, zero = F.coalesce("_units", F.lit(0)), F.lit(0).cast("decimal(10,2)")
    rest = F.greatest(F.lit(0), F.col("quantity") - units)
    value = F.coalesce("_value", zero) + rest * F.coalesce("cost", zero)
    return stock.join(filled, "product_id", "left").join(known, "product_id", "left").select(
        "product_id", "quantity", units.alias("received_units"), value.cast(AMOUNT).alias("stock_value"))


def stockouts(posted: DataFrame, inventory: DataFrame, start: str, end: str) -> DataFrame:
    """How often and how long each product had no stock from ``start`` up to ``end``, and units sold beyond stock.

    Stock opens as in ``inventory``; products without a stock row aren't out before
    their first movement. ``posted`` holds posted movements with their balances.
    Only moments at which a product runs out or is back in stock are compared, through
    prefix scans, so a best seller's history is spread over many tasks.
    """
    first, last = (F.lit(x).cast("timestamp_ntz") for x in (start, end))
    moved = posted.select("product_id", F.greatest("created_at", first).alias("at"), F.struct(*LEDGER_ORDER).alias("_key"), (F.col("after_quantity") <= 0).alias("out"))
    opening = inventory.select("product_id", first.alias("at"), (F.col("quantity") <= 0).alias("out"))
    # The opening has no key and so comes before all movements of its moment.
    states = (moved.where(F.col("at") < last).unionByName(opening, allowMissingColumns=True).groupBy("product_id", "at")
              .agg(F.coalesce(F.max_by("out", "_key"), F.max(F.when(F.col("_key").isNull(), F.col("out")))).alias("out")))
    products = inventory.select("product_id").union(posted.select("product_id")).distinct()
    states = states.unionByName(products.select("product_id", last.alias("at"), F.lit(False).alias("out")))
    # A product has hardly more states than movements.
    busy = posted.groupBy("product_id").agg((F.count("*") > BUSY_ROWS).alias("busy")).where("busy")
    states = states.join(F.broadcast(busy), "product_id", "left").withColumn("busy", F.coalesce("busy", F.lit(False)))
    chunk = busy_day_chunk("at", "busy")
    seen = prefix_scan(states, ["product_id"], ["at"], chunk, lasts={"_was": F.col("out")}, inclusive=False, busy="busy")
    turns = seen.where(F.col("out") != F.coalesce("_was", F.lit(False)))
    turns = prefix_scan(turns, ["product_id"], ["at"], chunk, lasts={"_since": F.col("at")}, inclusive=False)
    length = F.timestamp_diff("SECOND", F.col("_since"), F.col("at"))
    spells = turns.where("not out").groupBy("product_id").agg(
        F.count("*").alias("stockouts"), F.sum(length).alias("out_seconds"), F.max(length).alias("longest_seconds"))
    beyond = F.greatest(F.lit(0), -F.col("delta") - F.greatest(F.lit(0), F.col("before_quantity")))
    oversold = posted.where("kind = 'sale'").groupBy("product_id").agg(F.sum(beyond).alias("oversold_units"))
    found = products.join(spells, "product_id", "left").join(oversold, "product_id", "left")
    return found.select("product_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("stockouts", "out_seconds", "longest_seconds", "oversold_units")])


def retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers who bought again, and what they spent, per month of first purchase and month.

    Purchases are summed per customer and month before anything else, so the counter customer costs no more than others.
    """
    known = customers.select(F.col("id").alias("customer_id")).distinct()
    bought = (orders.where("status = 'completed' and created_at is not null and customer_id is not null")
              .groupBy("customer_id", _month("created_at").alias("month")).agg(F.sum("final_amount").alias("spent"))
              # A semi join would move ahead of the sums.
              .join(known, "customer_id"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    sums = bought.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers"), F.sum("spent").cast(AMOUNT).alias("revenue"))
    # One row per pair of months: all customers of a cohort are active in its first month.
    size = F.first("active_customers").over(Window.partitionBy("cohort").orderBy("month"))
    return sums.select("cohort", "month", size.alias("cohort_size"), "active_customers", "revenue")


def plan_purchases(products: DataFrame, inventory: DataFrame, suppliers: DataFrame, receipts: DataFrame,
                   receipt_items: DataFrame) -> DataFrame:
    """What to order of each product low on stock: up to its maximum, where it was last bought."""
    stock = inventory.select("product_id", "quantity", "min_stock_level", "max_stock_level")
    quantity = F.coalesce("quantity", F.lit(0))
    low = (products.select(F.col("id").alias("product_id"), "cost").join(stock, "product_id", "left")
           .where(quantity <= F.coalesce("min_stock_level", F.lit(DEFAULT_MIN_STOCK)))
           .withColumn("order_quantity", F.coalesce("max_stock_level", F.lit(DEFAULT_MAX_STOCK)).cast("bigint") - quantity)
           .where("order_quantity > 0"))
    known = suppliers.select(F.col("id").alias("supplier_id"))
    done = (receipts.where("status = 'completed'").join(known, "supplier_id", "left_semi")
            .select(F.col("id").alias("stock_in_id"), "supplier_id", "created_at"))
    latest = receipt_items.where("quantity > 0").join(done, "stock_in_id").groupBy("product_id").agg(
        F.max_by(F.struct("supplier_id", "cost_price"), F.struct("created_at", "stock_in_id", "id")).alias("_source"))
    cost = F.when(F.col("_source").isNull(), F.col("cost")).otherwise(F.col("_source.cost_price"))
    return low.join(latest, "product_id", "left").select(
        "product_id", "_source.supplier_id", "order_quantity", cost.alias("unit_cost"),
        (F.col("order_quantity") * cost).cast(AMOUNT).alias("line_cost"))


def bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    Cancelled orders don't count. Lines are dealt by order, a limited number to each
    task, and an order pairs its own few products there. Pairs are counted before the
    shuffle, so a best seller costs no more than others.
    """
    spark = items.sparkSession
    tasks = max(items.count() // BASKET_LINES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    valid = orders.where("not (status <=> 'cancelled')").select(F.col("id").alias("order_id")).repartition(tasks, "order_id").distinct()
    sold = items.where("quantity > 0").select("order_id", "product_id").repartition(tasks, "order_id")
    baskets = sold.groupBy("order_id").agg(F.collect_set("product_id").alias("_products")).join(valid, "order_id")
    held = baskets.select(F.explode("_products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("baskets"))
    total = baskets.select(F.count("_products")).scalar()
    pairs = (baskets.select("_products", F.explode("_products").alias("product_a"))
             .select("product_a", F.explode(F.filter("_products", lambda other: other > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("together")))
    busy = busy_keys(items, "product_id", "order_id")
    for side, other in (("a", "b"), ("b", "a")):
        key = f"product_{side}"
        pairs = join_busy(pairs, held.select(F.col("product_id").alias(key), F.col("baskets").alias(f"baskets_{side}")), key, f"product_{other}",
                          busy=busy and busy.withColumnRenamed("product_id", key))
    a, b, both = (F.col(x).cast("double") for x in ("baskets_a", "baskets_b", "together"))
    return pairs.select("product_a", "product_b", "together", "baskets_a", "baskets_b", (both * total / (a * b)).alias("lift"))


def order_sheets(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The printable sheet of every order with a known customer, lines included."""
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    line = ["product_id", "product_name", "price", "quantity", "subtotal"]
    lines = items.join(names, "product_id").groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("id", *line))).alias("_lines"))
    lines = lines.withColumn("_lines", F.transform("_lines", lambda x: F.struct(*[x[c].alias(c) for c in line])))
    who = customers.select(F.col("id").alias("customer_id"), F.coalesce(F.concat("name", F.lit(" ("), "phone", F.lit(")")), "name").alias("customer"))

    def label(code: str) -> Column:
        return F.concat(F.upper(F.substring(code, 1, 1)), F.lower(F.substr(code, F.lit(2))))

    return orders.withColumnRenamed("id", "order_id").join(who, "customer_id").join(lines, "order_id", "left").select(
        "order_id", "created_at", "customer", label("payment_method").alias("payment"), label("status").alias("status"),
        format_money(F.col("total_amount")).alias("total_text"),
        format_money(F.coalesce("discount", F.lit(0))).alias("discount_text"),
        format_money(F.col("final_amount")).alias("final_text"),
        F.coalesce("_lines", F.array()).cast(SHEET_LINES).alias("lines"))
