"""Declared schemas of the raw sales extracts and table specs of the star.

The raw schemas are what the ingest applies on read.  The star specs carry
what a catalog with unenforced constraints would hold: primary keys, unique
keys, foreign keys, NOT NULL columns and the physical layout of each table.
Spark's file tables cannot enforce these, so the audit jobs check them and
the write jobs guard the NOT NULL columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BIGINT, STRING, DATE, BOOLEAN = T.LongType(), T.StringType(), T.DateType(), T.BooleanType()
MONEY = T.DecimalType(38, 9)
WALL_CLOCK = T.TimestampNTZType()
INSTANT = T.TimestampType()


def schema(*columns: tuple[str, T.DataType]) -> T.StructType:
    """A flat, all-nullable schema from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "stg_customer": schema(
        ("Customer_ID", BIGINT), ("First", STRING), ("Last", STRING), ("Age", BIGINT), ("Country", STRING),
        ("Date_of_Birth", DATE), ("Country_ISO", STRING),
    ),
    "stg_order": schema(
        ("Order_ID", BIGINT), ("Item", STRING), ("Amount", MONEY), ("Customer_ID", BIGINT), ("Order_Date", WALL_CLOCK),
    ),
    "stg_order_line": schema(("Order_ID", BIGINT), ("Product_ID", BIGINT), ("Quantity", BIGINT)),
    "stg_shipping": schema(
        ("Shipping_ID", BIGINT), ("Status", STRING), ("Customer_ID", BIGINT), ("Order_ID", BIGINT),
        ("Shipping_Date", DATE), ("Status_Update_Date", DATE),
    ),
    "customer_feed": schema(
        ("Customer_ID", BIGINT), ("First_Name", STRING), ("Last_Name", STRING), ("DOB", DATE),
        ("Effective_Date", DATE), ("Seq", BIGINT), ("Load_Date", DATE),
    ),
    "product_feed": schema(
        ("Product_ID", BIGINT), ("Product_Name", STRING), ("Cost", MONEY), ("Effective_Date", DATE),
        ("Seq", BIGINT), ("Load_Date", DATE),
    ),
    "country_ref": schema(("Country_ISO", STRING), ("Country_Name", STRING)),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Shipment extracts of many load days in one table; not part of a nightly delivery.
SHIPPING_HISTORY = schema(*((f.name, f.dataType) for f in RAW_SCHEMAS["stg_shipping"].fields), ("Load_Date", DATE))


def raw_schema(table: str) -> T.StructType:
    return SHIPPING_HISTORY if table == "stg_shipping_history" else RAW_SCHEMAS[table]


@dataclass(frozen=True)
class TableSpec:
    """Physical and logical description of one warehouse table."""

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    unique: tuple[tuple[str, tuple[str, ...]], ...] = ()
    foreign_keys: tuple[tuple[str, str, str, str], ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    pk_name: str = ""
    comment: str = ""
    partition_grain: str = "value"
    columns: tuple[str, ...] = field(default=(), compare=False)

    def struct(self) -> T.StructType:
        return self.schema

    def column_names(self) -> list[str]:
        return [f.name for f in self.struct().fields]

    def partition_columns(self) -> list[tuple[str, object]]:
        """Folder columns for the write: (name, expression), the expression None for a plain column.

        With grain 'month' a date column partitions by its month, in a column
        named ``<column>_month``: one folder per month instead of per day keeps
        files large enough to read efficiently, while a date filter still
        prunes folders through the month column.
        """
        from pyspark.sql import functions as F

        if self.partition_grain == "month":
            return [(f"{c}_month", F.trunc(F.col(c), "month")) for c in self.partition_by]
        return [(c, None) for c in self.partition_by]


# The six star tables, their declared keys and layout.  Foreign keys read
# (constraint name, child column, parent table, parent column).
DIM_COUNTRY = TableSpec(
    name="dim_country",
    schema=schema(("Country_ISO", STRING), ("Country_Name", STRING)),
    primary_key=("Country_ISO",),
    pk_name="pk_dim_country",
    not_null=("Country_ISO",),
    sort_by=("Country_ISO",),
    comment="ISO-3166 country reference list",
)
DIM_PRODUCT = TableSpec(
    name="dim_product",
    schema=schema(
        ("Product_SK", BIGINT), ("Product_ID", BIGINT), ("Product_Name", STRING), ("Cost", MONEY),
        ("Effective_From", DATE), ("Effective_To", DATE), ("Is_Current", BOOLEAN),
    ),
    primary_key=("Product_SK",),
    pk_name="pk_dim_product",
    not_null=("Product_SK", "Effective_From"),
    unique=(("uq_product_nat", ("Product_ID", "Effective_From")),),
    partition_by=("Effective_From",),
    sort_by=("Product_ID",),
    comment="Slowly-changing product dimension (T2)",
    partition_grain="month",
)
DIM_CUSTOMER = TableSpec(
    name="dim_customer",
    schema=schema(
        ("Customer_SK", BIGINT), ("Customer_ID", BIGINT), ("First_Name", STRING), ("Last_Name", STRING), ("DOB", DATE),
        ("Under30_Flag", BOOLEAN), ("Effective_From", DATE), ("Effective_To", DATE), ("Is_Current", BOOLEAN),
    ),
    primary_key=("Customer_SK",),
    pk_name="pk_dim_customer",
    not_null=("Customer_SK", "Effective_From"),
    unique=(("uq_customer_nat", ("Customer_ID", "Effective_From")),),
    partition_by=("Effective_From",),
    sort_by=("Customer_ID",),
    comment="Slowly-changing customer dimension (T2)",
    partition_grain="month",
)
DIM_SHIP_STATUS = TableSpec(
    name="dim_ship_status",
    schema=schema(
        ("ShipStatus_SK", BIGINT), ("Order_ID", BIGINT), ("Status", STRING), ("Effective_From", DATE),
        ("Effective_To", DATE), ("Is_Current", BOOLEAN),
    ),
    primary_key=("ShipStatus_SK",),
    pk_name="pk_dim_shipstatus",
    not_null=("ShipStatus_SK", "Effective_From"),
    unique=(("uq_ship_nat", ("Order_ID", "Effective_From")),),
    partition_by=("Effective_From",),
    sort_by=("Order_ID",),
    comment="Shipping status history (T2)",
    partition_grain="month",
)
FACT_SALES = TableSpec(
    name="fact_sales",
    schema=schema(
        ("Order_ID", BIGINT), ("Order_Date", WALL_CLOCK), ("Customer_SK", BIGINT), ("Country_ISO", STRING),
        ("ShipStatus_SK", BIGINT), ("Amount", MONEY),
    ),
    primary_key=("Order_ID",),
    pk_name="pk_fact_sales",
    not_null=("Order_ID", "Customer_SK"),
    foreign_keys=(
        ("fk_fact_customer", "Customer_SK", "dim_customer", "Customer_SK"),
        ("fk_fact_country", "Country_ISO", "dim_country", "Country_ISO"),
        ("fk_fact_shipstat", "ShipStatus_SK", "dim_ship_status", "ShipStatus_SK"),
    ),
    partition_by=("order_month",),
    sort_by=("Customer_SK", "Country_ISO", "ShipStatus_SK"),
    comment="Sales fact – one row per order",
)
BRIDGE_ORDER_PRODUCT = TableSpec(
    name="bridge_order_product",
    schema=schema(("Order_ID", BIGINT), ("Product_SK", BIGINT), ("Quantity", BIGINT)),
    primary_key=("Order_ID", "Product_SK"),
    pk_name="pk_bridge_op",
    not_null=("Order_ID", "Product_SK"),
    foreign_keys=(
        ("fk_bridge_order", "Order_ID", "fact_sales", "Order_ID"),
        ("fk_bridge_product", "Product_SK", "dim_product", "Product_SK"),
    ),
    sort_by=("Order_ID", "Product_SK"),
    comment="Bridge table to explode order-level facts by product",
)

STAR_SPECS: tuple[TableSpec, ...] = (
    DIM_COUNTRY,
    DIM_PRODUCT,
    DIM_CUSTOMER,
    DIM_SHIP_STATUS,
    FACT_SALES,
    BRIDGE_ORDER_PRODUCT,
)
SPEC_BY_NAME = {s.name: s for s in STAR_SPECS}

QUALITY_LOG_SCHEMA = schema(
    ("check_timestamp", INSTANT), ("table_name", STRING), ("completeness_errors", BIGINT),
    ("domain_errors", BIGINT), ("referential_errors", BIGINT), ("uniqueness_errors", BIGINT),
    ("range_errors", BIGINT), ("future_date_errors", BIGINT), ("ship_order_link_errors", BIGINT),
    ("overall_result", STRING),
)

# Descriptions of the quality log's columns, kept as column comments.
QUALITY_LOG_COMMENTS = {
    "check_timestamp": "UTC time at which the quality run began",
    "table_name": "Source table evaluated in this row",
    "completeness_errors": "Rows missing a required column",
    "domain_errors": "Rows with a value outside the allowed set",
    "referential_errors": "Rows whose reference matches no parent row",
    "uniqueness_errors": "Key values held by more than one row",
    "range_errors": "Rows with an out-of-range number",
    "future_date_errors": "Rows dated after the run time",
    "ship_order_link_errors": "Shipments not linked to an order through their customer",
    "overall_result": "PASS when every counter is zero, else FAIL",
}
