"""Declared schemas of the feeds, the warehouse, the mart and the load log.

The sources declare nothing, so every table here gets an explicit type. Member
specs describe the three dimensions once, so that the upsert, the winner rule and
the key lookup are written generically.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ORDER_COLS = ("order_id", "order_created_date", "order_completion_date", "order_status")
CRAFTSMAN_COLS = ("craftsman_id", "craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email")
PRODUCT_COLS = ("product_id", "product_name", "product_description", "product_type", "product_price")
CUSTOMER_COLS = ("customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email")

# The 19 columns of a conformed order row, in their declared order.
CONFORMED_COLS = ORDER_COLS + CRAFTSMAN_COLS + PRODUCT_COLS + CUSTOMER_COLS

PRICE_TYPE = T.DecimalType(15, 2)


def column_type(name: str) -> T.DataType:
    if name.endswith("_id"):
        return T.LongType()
    if name.endswith("_date") or name.endswith("_birthday"):
        return T.DateType()
    if name == "product_price":
        return PRICE_TYPE
    return T.StringType()


def struct_of(cols) -> T.StructType:
    return T.StructType([T.StructField(c, column_type(c), True) for c in cols])


CONFORMED_SCHEMA = struct_of(CONFORMED_COLS)

# Staged rows also carry a digest of their product description, null if they have none.
TEXT_DIGEST = "product_description_digest"
STAGED_SCHEMA = T.StructType([*CONFORMED_SCHEMA.fields, T.StructField(TEXT_DIGEST, T.BinaryType())])

# Feed tables: logical name -> declared columns, in stored order.
FEED_TABLES = {
    "src1_wide_orders": CONFORMED_COLS,
    "src2_masters_products": CRAFTSMAN_COLS + PRODUCT_COLS,
    "src2_orders_customers": ORDER_COLS + ("craftsman_id", "product_id") + CUSTOMER_COLS,
    "src3_orders": ORDER_COLS + PRODUCT_COLS + ("craftsman_id", "customer_id"),
    "src3_craftsmen": CRAFTSMAN_COLS,
    "src3_customers": CUSTOMER_COLS,
    "ext_products_orders": ORDER_COLS + CRAFTSMAN_COLS + PRODUCT_COLS + ("customer_id",),
    "ext_customers": CUSTOMER_COLS,
}

# The order table of each feed, under the feed's name.
FEED_ORDER_TABLES = {
    "wide": "src1_wide_orders",
    "catalogue": "src2_orders_customers",
    "normalised": "src3_orders",
    "external": "ext_products_orders",
}
FEED_NAMES = tuple(FEED_ORDER_TABLES)

# The four order statuses the report counts; anything else is only "not done".
KNOWN_STATUSES = ("created", "in progress", "delivery", "done")


@dataclass(frozen=True)
class MemberSpec:
    """One dimension: its business key, the attributes a match overwrites, its id."""

    kind: str
    table: str
    id_col: str
    keys: tuple
    attrs: tuple

    @property
    def columns(self) -> tuple:
        return (self.id_col,) + self.keys + self.attrs + ("load_dttm",)


CRAFTSMAN = MemberSpec(
    "craftsman", "d_craftsman", "craftsman_id",
    ("craftsman_name", "craftsman_email"), ("craftsman_address", "craftsman_birthday"),
)
PRODUCT = MemberSpec(
    "product", "d_product", "product_id",
    ("product_name", "product_description", "product_price"), ("product_type",),
)
CUSTOMER = MemberSpec(
    "customer", "d_customer", "customer_id",
    ("customer_name", "customer_email"), ("customer_address", "customer_birthday"),
)
MEMBERS = (CRAFTSMAN, PRODUCT, CUSTOMER)

MEMBER_IDS = tuple(m.id_col for m in MEMBERS)

# Business key of a fact row: the seven member key columns plus the created date.
FACT_BUSINESS_KEY = CRAFTSMAN.keys + PRODUCT.keys + CUSTOMER.keys + ("order_created_date",)
# Key of f_order in the warehouse: member ids plus the created date.
FACT_KEY = ("craftsman_id", "product_id", "customer_id", "order_created_date")
FACT_ATTRS = ("order_completion_date", "order_status")
FACT_COLS = ("order_id",) + FACT_KEY + FACT_ATTRS + ("load_dttm",)

# Columns that must be non-null for a row to enter the fact, in the order used to
# name the reason of a reject.
REQUIRED_FOR_FACT = (
    "craftsman_name", "craftsman_email", "product_name", "product_description",
    "product_price", "customer_name", "customer_email", "order_created_date",
)

STAMP_TYPE = T.TimestampType()


def dimension_schema(spec: MemberSpec) -> T.StructType:
    fields = [T.StructField(spec.id_col, T.LongType(), False)]
    fields += [T.StructField(c, column_type(c), True) for c in spec.keys + spec.attrs]
    fields.append(T.StructField("load_dttm", STAMP_TYPE, True))
    return T.StructType(fields)


FACT_SCHEMA = T.StructType(
    [T.StructField("order_id", T.LongType(), False)]
    + [T.StructField(c, column_type(c), True) for c in FACT_KEY + FACT_ATTRS]
    + [T.StructField("load_dttm", STAMP_TYPE, True)]
)

REJECT_SCHEMA = T.StructType(
    CONFORMED_SCHEMA.fields + [T.StructField("reason", T.StringType(), False)]
)

# The customer mart: one row per customer and report month.
MART_COLS = (
    "id", "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email",
    "customer_expenses", "platform_money", "count_order", "avg_price_order",
    "median_time_order_completed", "top_master", "count_order_created", "count_order_in_progress",
    "count_order_delivery", "count_order_done", "count_order_not_done", "report_period",
)
MART_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("customer_name", T.StringType(), False),
    T.StructField("customer_address", T.StringType(), False),
    T.StructField("customer_birthday", T.DateType(), False),
    T.StructField("customer_email", T.StringType(), False),
    T.StructField("customer_expenses", T.DecimalType(15, 2), False),
    T.StructField("platform_money", T.LongType(), False),
    T.StructField("count_order", T.LongType(), False),
    T.StructField("avg_price_order", T.DecimalType(10, 2), False),
    T.StructField("median_time_order_completed", T.DecimalType(10, 1), True),
    T.StructField("top_master", T.StringType(), False),
    T.StructField("count_order_created", T.LongType(), False),
    T.StructField("count_order_in_progress", T.LongType(), False),
    T.StructField("count_order_delivery", T.LongType(), False),
    T.StructField("count_order_done", T.LongType(), False),
    T.StructField("count_order_not_done", T.LongType(), False),
    T.StructField("report_period", T.StringType(), False),
])
# Required (non-null) mart columns, checked before any write.
MART_REQUIRED = tuple(f.name for f in MART_SCHEMA.fields if not f.nullable)
# Integer digits each mart decimal can hold.
MART_DECIMAL_DIGITS = {
    "customer_expenses": 13,
    "avg_price_order": 8,
    "median_time_order_completed": 9,
}

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("load_dttm", STAMP_TYPE, False),
])
