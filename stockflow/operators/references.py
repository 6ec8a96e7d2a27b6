"""Changes that run along the references between the shop's tables: archiving, merging and refusing rows.

Every reference is declared once, in ``REFERENCES``. Each table is settled after the
tables that its fate depends on, and its verdicts are stored before the next one, so
plans stay small and no step is computed twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import clean_text, fold_key
from stockflow.operators.masterdata import REFERENCES
from stockflow.operators.rules import first_breach
from stockflow.session import StagedTables
from stockflow.sources.tables import SPECS

# Rows that go with the row they refer to; all other references keep it in place.
CASCADES = {("sales_order_items", "order_id"), ("stock_in_items", "stock_in_id"), ("stock_out_items", "stock_out_id"), ("inventory", "product_id")}
# A table comes after all tables whose rows can keep its own in place.
DELETE_ORDER = ("stock_counts", "sales_orders", "stock_in", "stock_out", "products", "customers", "suppliers")
# A table comes after the tables that it refers to.
PARENTS_FIRST = ("products", "customers", "suppliers", "inventory", "sales_orders", "stock_in", "stock_out",
                 "sales_order_items", "stock_in_items", "stock_out_items")
# Columns whose values tell records of a table apart.
UNIQUE = {"products": "barcode", "customers": "phone"}


def _referring(parent: str, cascade: bool) -> list[tuple[str, str]]:
    """Tables and columns that refer to ``parent``."""
    return [(child, column) for child, _, column, target in REFERENCES
            if target == parent and ((child, column) in CASCADES) == cascade]


def _count_references(tables: dict[str, DataFrame], references: list[tuple[str, str]], name: str) -> DataFrame | None:
    """``id`` and the number of rows that refer to it, counted before the shuffle."""
    rows = [tables[child].select(F.col(column).alias("id")) for child, column in references if child in tables]
    return reduce(DataFrame.unionAll, rows).where("id is not null").groupBy("id").agg(F.count("*").alias(name)) if rows else None


def delete_rows(tables: dict[str, DataFrame], requested: dict[str, Column]) -> tuple[DataFrame, dict[str, DataFrame], dict[str, DataFrame]]:
    """Delete the ``requested`` rows of each table unless a remaining row refers to them.

    ``requested`` maps tables to conditions; NULL counts as false. Lines go with their
    document and stock rows with their product. Returns one verdict per requested row that
    has an ``id`` (``table_name``, ``row_id``, ``deleted``, ``lines_deleted``, ``used_by``),
    the remaining rows and the deleted rows of every table.
    """
    left, gone, verdicts = dict(tables), {name: [] for name in tables}, []
    staged = StagedTables(next(iter(tables.values())).sparkSession, "deletes")
    for name in [x for x in DELETE_ORDER if x in requested]:
        asked = F.coalesce(requested[name], F.lit(False))
        if "id" not in left[name].columns:
            gone[name].append(left[name].where(asked))
            left[name] = left[name].where(~asked)
            continue
        rows = left[name].where(asked).select("id").distinct()
        documents = [x for x in _referring(name, cascade=True) if x[0] != "inventory"]
        for references, count in ((_referring(name, cascade=False), "used_by"), (documents, "lines_deleted")):
            found = _count_references(left, references, count)
            rows = rows.withColumn(count, F.lit(0)) if found is None else rows.join(found, "id", "left")
        used, lines = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("used_by", "lines_deleted"))
        rows = staged.write(rows.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), (used == 0).alias("deleted"),
                                        F.when(used == 0, lines).otherwise(0).alias("lines_deleted"), used.alias("used_by")))
        verdicts.append(rows)
        # Stored ids take far less room on disk than in memory, so by their files' size too many would be broadcast.
        ids = rows.where("deleted").select("row_id").hint("merge")
        for child, column in [(name, "id"), *_referring(name, cascade=True)]:
            if child in left:
                match = ids.withColumnRenamed("row_id", column)
                gone[child].append(left[child].join(match, column, "left_semi").select(*left[child].columns))
                left[child] = left[child].join(match, column, "left_anti").select(*left[child].columns)
    removed = {name: reduce(DataFrame.unionByName, parts) if parts else tables[name].limit(0) for name, parts in gone.items()}
    return reduce(DataFrame.unionByName, verdicts), left, removed


def refuse_rows(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split the tables into rows that keep all rules at once and the others; returns (kept, refused).

    The first failing check is the reason: ``length``, ``enum``, ``missing_parent`` (a
    reference to no row or to a refused one) or ``duplicate`` (a barcode or phone that a
    kept row with a lower id has, ignoring case, accents and white space at the ends).
    """
    staged = StagedTables(next(iter(tables.values())).sparkSession, "rules")
    kept, refused = {}, []
    for name in [x for x in PARENTS_FIRST if x in tables]:
        spec, rows = SPECS[name], tables[name]
        rows = rows.withColumn("_reason", first_breach(spec, ("length", "enum")))
        for child, _, column, parent in REFERENCES:
            if child == name and parent in kept:
                known = kept[parent].select(F.col("id").alias(column), F.lit(True).alias("_known"))
                lost = F.when(F.col(column).isNotNull() & F.col("_known").isNull(), F.lit("missing_parent"))
                rows = rows.join(known, column, "left").withColumn("_reason", F.coalesce("_reason", lost)).drop("_known")
        if name in UNIQUE:
            rows = rows.withColumn("_k", fold_key(clean_text(UNIQUE[name])))
            firsts = rows.where("_reason is null and _k is not null").groupBy("_k").agg(F.min("id").alias("_first"))
            again = F.when(F.col("id") > F.col("_first"), F.lit("duplicate"))
            rows = rows.join(firsts, "_k", "left").withColumn("_reason", F.coalesce("_reason", again))
        rows = staged.write(rows.select(*spec.columns, "_reason"))
        kept[name] = rows.where("_reason is null").drop("_reason")
        refused.append(rows.where("_reason is not null").select(
            F.lit(name).alias("table_name"), F.col(spec.columns[0]).alias("row_id"), F.col("_reason").alias("reason")))
    return kept, reduce(DataFrame.unionByName, refused)


def _same_records(rows: DataFrame, column: str) -> DataFrame:
    """``id`` and ``kept_id`` of records whose non-empty ``column`` is that of a lower id."""
    keyed = rows.select("id", fold_key(clean_text(column)).alias("_k")).where("_k <> ''")
    firsts = keyed.groupBy("_k").agg(F.min("id").alias("kept_id"))
    return keyed.join(firsts, "_k").where("id > kept_id").select("id", "kept_id")


def merge_records(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge products that share a barcode and customers that share a phone; returns (groups, new tables).

    The lowest id stays as stored, and all references to the others move to it. Stock rows
    of one product become one: quantities are added, the rest is that of the lowest id.
    Each group gives ``kept_id``, ``merged_ids``, ``moved_rows`` outside inventory and ``quantity``.
    """
    staged = StagedTables(next(iter(tables.values())).sparkSession, "merge")
    new, groups = dict(tables), []
    for name, column in UNIQUE.items():
        same = staged.write(_same_records(tables[name], column))
        new[name] = tables[name].join(same, "id", "left_anti").select(*tables[name].columns)
        references = [(child, key) for child, _, key, parent in REFERENCES if parent == name and child in tables]
        moved = _count_references(tables, [x for x in references if x[0] != "inventory"], "_n")
        found = same.join(moved, "id", "left").groupBy("kept_id").agg(
            F.array_sort(F.collect_list("id")).alias("merged_ids"), F.coalesce(F.sum("_n"), F.lit(0)).alias("moved_rows"))
        for child, key in references:
            target = F.coalesce("kept_id", key)
            rows = new[child].join(same.withColumnRenamed("id", key), key, "left")
            if child == "inventory":
                rest = [c for c in tables[child].columns if c not in (key, "quantity")]
                rows = rows.groupBy(target.alias("_target")).agg(F.sum("quantity").alias("quantity"), F.min_by(F.struct(*rest), key).alias("_rest"))
                new[child] = rows.select(F.col("_target").alias(key), "quantity", "_rest.*").select(*tables[child].columns)
            else:
                new[child] = rows.withColumn(key, target).select(*tables[child].columns)
        if name == "products":
            found = found.join(new["inventory"].select(F.col("product_id").alias("kept_id"), "quantity"), "kept_id", "left")
        else:
            found = found.withColumn("quantity", F.lit(None).cast("bigint"))
        groups.append(found.select(F.lit(name).alias("table_name"), "kept_id", "merged_ids", "moved_rows", "quantity"))
    return reduce(DataFrame.unionByName, groups), new
