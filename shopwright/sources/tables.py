"""Declared schemas and integrity rules of the shop's source tables.

Parquet enforces none of a relational model's rules, so each table carries
them as plain data in a :class:`TableSpec`: its typed schema, identity key,
required columns, maximum character widths, foreign keys, value checks and
column defaults. The constraint operators read these specs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(18, 2)


@dataclass(frozen=True)
class ForeignKey:
    """A nullable reference ``column`` to ``parent.parent_column``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """Schema and integrity rules of one source table."""

    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: dict[str, str] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def check_columns(self) -> dict[str, Column]:
        """Each check as a Column predicate that must not be false."""
        return {name: F.expr(sql) for name, sql in self.checks.items()}


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_S, _L, _I, _TS, _D = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType(), T.DateType()

# Column defaults that the source model declares; "now" means the load time.
LOAD_TIME = "now"

SPECS: dict[str, TableSpec] = {
    "categories": TableSpec(
        "categories",
        _schema(("category_id", _L), ("name", _S), ("description", _S)),
        key="category_id",
        required=("name",),
        widths={"name": 100, "description": 255},
    ),
    "payment_methods": TableSpec(
        "payment_methods",
        _schema(("method_id", _L), ("name", _S), ("description", _S)),
        key="method_id",
        required=("name",),
        widths={"name": 100, "description": 255},
    ),
    "city_provinces": TableSpec(
        "city_provinces",
        _schema(("city", _S), ("province", _S), ("country", _S)),
        key="city",
        required=("province", "country"),
    ),
    "shoppers": TableSpec(
        "shoppers",
        _schema(
            ("user_id", _L), ("first_name", _S), ("last_name", _S), ("dni", _S),
            ("email", _S), ("password_hash", _S), ("registered_at", _TS),
        ),
        key="user_id",
        required=("first_name", "last_name", "dni", "email", "password_hash"),
        widths={"first_name": 100, "last_name": 100, "dni": 20, "email": 255, "password_hash": 255},
        defaults={"registered_at": LOAD_TIME},
        unique=("dni", "email"),
    ),
    "products": TableSpec(
        "products",
        _schema(
            ("product_id", _L), ("name", _S), ("description", _S), ("price", MONEY),
            ("stock", _I), ("category_id", _L),
        ),
        key="product_id",
        required=("name", "price", "stock"),
        widths={"name": 255},
        foreign_keys=(ForeignKey("category_id", "categories", "category_id"),),
    ),
    "product_snapshots": TableSpec(
        "product_snapshots",
        _schema(
            ("product_id", _L), ("snapshot_date", _D), ("name", _S), ("description", _S),
            ("price", MONEY), ("stock", _I), ("category_id", _L),
        ),
        key="product_id",
    ),
    "shop_orders": TableSpec(
        "shop_orders",
        _schema(("order_id", _L), ("user_id", _L), ("ordered_at", _TS), ("total", MONEY), ("status", _S)),
        key="order_id",
        required=("total",),
        widths={"status": 50},
        foreign_keys=(ForeignKey("user_id", "shoppers", "user_id"),),
        defaults={"ordered_at": LOAD_TIME, "status": "Pendiente"},
    ),
    "order_lines": TableSpec(
        "order_lines",
        _schema(("line_id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I), ("unit_price", MONEY)),
        key="line_id",
        required=("quantity", "unit_price"),
        foreign_keys=(
            ForeignKey("order_id", "shop_orders", "order_id"),
            ForeignKey("product_id", "products", "product_id"),
        ),
    ),
    "payment_history": TableSpec(
        "payment_history",
        _schema(
            ("payment_id", _L), ("order_id", _L), ("method_id", _L), ("amount", MONEY),
            ("paid_at", _TS), ("status", _S),
        ),
        key="payment_id",
        required=("amount",),
        widths={"status": 50},
        foreign_keys=(
            ForeignKey("order_id", "shop_orders", "order_id"),
            ForeignKey("method_id", "payment_methods", "method_id"),
        ),
        defaults={"paid_at": LOAD_TIME, "status": "Procesando"},
    ),
    "cart_items": TableSpec(
        "cart_items",
        _schema(("cart_item_id", _L), ("user_id", _L), ("product_id", _L), ("quantity", _I), ("added_at", _TS)),
        key="cart_item_id",
        required=("quantity",),
        foreign_keys=(
            ForeignKey("user_id", "shoppers", "user_id"),
            ForeignKey("product_id", "products", "product_id"),
        ),
        defaults={"added_at": LOAD_TIME},
    ),
    "order_payments": TableSpec(
        "order_payments",
        _schema(("order_payment_id", _L), ("order_id", _L), ("method_id", _L), ("amount_paid", MONEY)),
        key="order_payment_id",
        required=("amount_paid",),
        foreign_keys=(
            ForeignKey("order_id", "shop_orders", "order_id"),
            ForeignKey("method_id", "payment_methods", "method_id"),
        ),
    ),
    "shipping_addresses": TableSpec(
        "shipping_addresses",
        _schema(
            ("address_id", _L), ("user_id", _L), ("street", _S), ("city", _S), ("department", _S),
            ("province", _S), ("district", _S), ("state", _S), ("postal_code", _S), ("country", _S),
        ),
        key="address_id",
        required=("street", "city", "country"),
        widths={
            "street": 255, "city": 100, "department": 100, "province": 100, "district": 100,
            "state": 100, "postal_code": 20, "country": 100,
        },
        foreign_keys=(ForeignKey("user_id", "shoppers", "user_id"),),
    ),
    "address_snapshots": TableSpec(
        "address_snapshots",
        _schema(
            ("address_id", _L), ("snapshot_date", _D), ("user_id", _L), ("street", _S), ("city", _S),
            ("province", _S), ("postal_code", _S), ("country", _S),
        ),
        key="address_id",
    ),
    "product_reviews": TableSpec(
        "product_reviews",
        _schema(
            ("review_id", _L), ("user_id", _L), ("product_id", _L), ("rating", _I),
            ("comment", _S), ("reviewed_at", _TS),
        ),
        key="review_id",
        foreign_keys=(
            ForeignKey("user_id", "shoppers", "user_id"),
            ForeignKey("product_id", "products", "product_id"),
        ),
        checks={"rating": "rating BETWEEN 1 AND 5"},
        defaults={"reviewed_at": LOAD_TIME},
    ),
}

# The nine tables of the transactional model, parents before children.
LOAD_ORDER: tuple[str, ...] = (
    "categories",
    "payment_methods",
    "shoppers",
    "products",
    "shop_orders",
    "shipping_addresses",
    "product_reviews",
    "order_lines",
    "payment_history",
)
#: Every table of the source model; carts and amounts per payment method load last.
FULL_LOAD_ORDER = (*LOAD_ORDER, "cart_items", "order_payments")


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan source table ``name`` stored as ``{root}/{name}.parquet`` with its declared schema."""
    spec = SPECS[name]
    return spark.read.schema(spec.schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(rows: DataFrame, *keys: str, per_task: int = 1_000_000, sized_by: Sequence[DataFrame] = ()) -> DataFrame:
    """Deal many rows out by ``keys``, at most about ``per_task`` to a task; few rows stay as they are.

    Short numeric rows compress so well that tasks sized by bytes hold very many of them, which
    joins and aggregations then keep in memory unpacked. Rows that cost much to count are sized by
    the stored tables they come from. There are never fewer tasks than a shuffle has by default,
    as a join would deal the rows out once more.
    """
    tasks = -(-sum(table.count() for table in sized_by or (rows,)) // per_task)
    if tasks <= 1:
        return rows
    return rows.repartition(max(tasks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


class SourceTables:
    """Lazy access to the source tables below one folder: ``tables.shop_orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SPECS:
            return read_source(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)


# Schemas of the star tables, as the star schema job writes them.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _schema(
        ("date_key", _I), ("full_date", _D), ("year", _I), ("quarter", _I), ("month", _I),
        ("month_name", _S), ("day", _I), ("day_of_week_name", _S),
    ),
    "dim_customer_scd1": _schema(
        ("customer_key", _L), ("original_user_id", _L), ("full_name", _S), ("email", _S), ("dni", _S),
        ("registration_date", _D),
    ),
    "dim_product_scd2": _schema(
        ("product_key", _L), ("original_product_id", _L), ("product_name", _S), ("product_description", _S),
        ("category_name", _S), ("price", MONEY), ("is_current", T.BooleanType()), ("start_date", _D),
        ("end_date", _D),
    ),
    "dim_geography_scd2": _schema(
        ("geography_key", _L), ("original_address_id", _L), ("original_user_id", _L), ("full_address", _S),
        ("city", _S), ("province", _S), ("country", _S), ("postal_code", _S), ("is_current", T.BooleanType()),
        ("start_date", _D), ("end_date", _D),
    ),
    "fact_sales": _schema(
        ("order_detail_id", _L), ("date_key", _I), ("customer_key", _L), ("product_key", _L),
        ("geography_key", _L), ("order_id", _L), ("quantity_sold", _I), ("price_per_unit", MONEY),
        ("total_amount", AMOUNT), ("discount_amount", AMOUNT),
    ),
}

