"""Declared schemas of the shop tables and typed scans of them.

Parquet enforces neither NOT NULL, lengths nor domains, so each table carries
a small spec: its ``StructType``, the columns that must be filled and its key.
Scans always use the declared schema; a file whose columns are missing or
would only convert with loss is refused instead of being guessed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
LONG = T.LongType()
STR = T.StringType()
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    key: str | None = None
    # Rules for stored values: allowed codes, columns that may not be blank,
    # the most characters of a text and the lowest number.
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    filled: tuple[str, ...] = ()
    max_chars: dict[str, int] = field(default_factory=dict)
    lowest: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def has_rules(self) -> bool:
        return bool(self.enums or self.filled or self.max_chars or self.lowest)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Allowed values of the enumerated columns.
PAYMENT_METHODS = ("cash", "card", "online")
DOC_STATUSES = ("pending", "completed", "cancelled")
ISSUE_REASONS = ("damage", "gift", "internal_use", "return", "other")

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "products",
            _schema(("id", LONG), ("name", STR), ("price", MONEY), ("cost", MONEY), ("stock", LONG),
                    ("category", STR), ("barcode", STR), ("created_at", TS)),
            ("id", "name", "price"), "id",
            filled=("name",), max_chars={"name": 50, "category": 30, "barcode": 50}),
        TableSpec(
            "customers",
            _schema(("id", LONG), ("name", STR), ("phone", STR), ("email", STR), ("address", STR),
                    ("points", LONG), ("created_at", TS)),
            ("id", "name"), "id",
            filled=("name", "phone"), max_chars={"name": 50, "phone": 20, "email": 50}),
        TableSpec(
            "suppliers",
            _schema(("id", LONG), ("name", STR), ("contact_person", STR), ("phone", STR), ("email", STR),
                    ("address", STR), ("created_at", TS), ("updated_at", TS)),
            ("id", "name"), "id",
            filled=("name",),
            max_chars={"name": 100, "contact_person": 100, "phone": 20, "email": 100, "address": 255}),
        TableSpec(
            "inventory",
            _schema(("product_id", LONG), ("quantity", LONG), ("min_stock_level", LONG),
                    ("max_stock_level", LONG), ("last_updated", TS)),
            ("product_id", "quantity"), "product_id"),
        TableSpec(
            "sales_orders",
            _schema(("id", LONG), ("customer_id", LONG), ("total_amount", MONEY), ("discount", MONEY),
                    ("final_amount", MONEY), ("payment_method", STR), ("status", STR), ("created_at", TS)),
            ("id", "total_amount", "final_amount"), "id",
            {"payment_method": PAYMENT_METHODS, "status": DOC_STATUSES}),
        TableSpec(
            "sales_order_items",
            _schema(("id", LONG), ("order_id", LONG), ("product_id", LONG), ("quantity", LONG),
                    ("price", MONEY), ("subtotal", MONEY)),
            ("id", "order_id", "product_id", "quantity", "price", "subtotal"), "id"),
        TableSpec(
            "stock_in",
            _schema(("id", LONG), ("supplier_id", LONG), ("reference_no", STR), ("total_amount", MONEY),
                    ("notes", STR), ("status", STR), ("created_at", TS), ("completed_at", TS)),
            ("id",), "id", {"status": DOC_STATUSES}, max_chars={"reference_no": 50}),
        TableSpec(
            "stock_in_items",
            _schema(("id", LONG), ("stock_in_id", LONG), ("product_id", LONG), ("quantity", LONG),
                    ("cost_price", MONEY), ("total_cost", MONEY), ("notes", STR)),
            ("id", "stock_in_id", "product_id", "quantity", "cost_price", "total_cost"), "id",
            max_chars={"notes": 255}),
        TableSpec(
            "stock_out",
            _schema(("id", LONG), ("reference_no", STR), ("reason", STR), ("notes", STR),
                    ("created_at", TS), ("created_by", STR)),
            ("id", "reason"), "id", {"reason": ISSUE_REASONS}, max_chars={"reference_no": 50, "created_by": 50}),
        TableSpec(
            "stock_out_items",
            _schema(("id", LONG), ("stock_out_id", LONG), ("product_id", LONG), ("quantity", LONG),
                    ("notes", STR)),
            ("id", "stock_out_id", "product_id", "quantity"), "id",
            max_chars={"notes": 255}),
        TableSpec(
            "status_changes",
            _schema(("seq", LONG), ("doc_type", STR), ("doc_id", LONG), ("status", STR), ("created_at", TS)),
            ("seq", "doc_type", "doc_id", "created_at")),
        TableSpec(
            "stock_counts",
            _schema(("seq", LONG), ("product_id", LONG), ("quantity", LONG), ("notes", STR),
                    ("created_at", TS)),
            ("seq", "product_id", "created_at"),
            filled=("quantity", "notes"), lowest={"quantity": 0}),
    ]
}

SHOP_TABLES: tuple[str, ...] = tuple(SPECS)


def _lossless(src: T.DataType, dst: T.DataType) -> bool:
    """True when every value of ``src`` converts to ``dst`` without loss."""
    if src == dst:
        return True
    ints = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
    if src in ints and dst in ints:
        return ints.index(src) <= ints.index(dst)
    if isinstance(src, T.DecimalType) and isinstance(dst, T.DecimalType):
        return src.scale <= dst.scale and (src.precision - src.scale) <= (dst.precision - dst.scale)
    if src in ints and isinstance(dst, T.DecimalType):
        digits = {0: 3, 1: 5, 2: 10, 3: 19}[ints.index(src)]
        return dst.precision - dst.scale >= digits
    if isinstance(src, T.StringType) and isinstance(dst, T.StringType):
        return True
    return False


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one shop table stored at ``location/name.parquet``.

    The file's own schema is checked first (metadata only): a missing column
    or a type that would convert with loss raises ``ValueError``. The scan
    itself then uses the declared schema so that every job sees one typing.
    """
    spec = SPECS[name]
    path = table_path(location, name) if fmt == "parquet" else f"{location.rstrip('/')}/{name}"
    df = spark.read.format(fmt).load(path)
    found = {f.name: f.dataType for f in df.schema.fields}
    for f in spec.schema.fields:
        if f.name not in found:
            raise ValueError(f"{name}: column {f.name} is missing")
        if not _lossless(found[f.name], f.dataType):
            raise ValueError(f"{name}: column {f.name} is {found[f.name].simpleString()}, "
                             f"which does not convert to {f.dataType.simpleString()} without loss")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_tables(spark: SparkSession, location: str, names=SHOP_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, location, n) for n in names}


def write_table(df: DataFrame, location: str, name: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Persist a table as Parquet below ``location``; never overwrites by default."""
    path = table_path(location, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


class Tables:
    """Lazy accessor for the shop tables in one folder: ``Tables(spark, d).products``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SPECS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
