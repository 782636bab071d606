"""Schema definitions for order lines and their lookup tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(18, 2)
FRACTION = DecimalType(9, 4)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats it as a literal identifier."""
    return "`{}`".format(name.replace("`", "``"))


ORDER_LINE_SCHEMA = build_schema(
    row_id=LongType(),
    order_id=TEXT,
    order_date=DateType(),
    ship_date=DateType(),
    ship_mode=TEXT,
    customer_id=TEXT,
    customer_name=TEXT,
    segment=TEXT,
    country=TEXT,
    city=TEXT,
    state=TEXT,
    postal_code=TEXT,
    region=TEXT,
    product_id=TEXT,
    category=TEXT,
    sub_category=TEXT,
    product_name=TEXT,
    sales=MONEY,
    quantity=LongType(),
    discount=FRACTION,
    profit=MONEY,
)
ORDER_COLUMNS = tuple(ORDER_LINE_SCHEMA.names)
DATE_COLUMNS = ("order_date", "ship_date")
NUMBER_COLUMNS = ("row_id", "sales", "quantity", "discount", "profit")

# Reports group products by name because several IDs may refer to the same product.
PRODUCT_KEYS = ("product_name", "sub_category", "category")
# Sub-category names are not unique: the same name may appear in several categories.
CATEGORY_KEYS = ("category", "sub_category")

# Raw CSV header names, one for each of ORDER_COLUMNS and in the same order.
RAW_HEADERS = (
    "Row ID",
    "Order ID",
    "Order Date",
    "Ship Date",
    "Ship Mode",
    "Customer ID",
    "Customer Name",
    "Segment",
    "Country",
    "City",
    "State",
    "Postal Code",
    "Region",
    "Product ID",
    "Category",
    "Sub-Category",
    "Product Name",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
)
RAW_LINE_SCHEMA = build_schema(**dict.fromkeys(ORDER_COLUMNS, TEXT))

DERIVED_SCHEMA = build_schema(
    profit_margin=DoubleType(),
    order_to_ship_days=IntegerType(),
    order_year=IntegerType(),
    order_month=IntegerType(),
    order_quarter=IntegerType(),
    order_month_name=TEXT,
    revenue_per_unit=DoubleType(),
)
DERIVED_COLUMNS = tuple(DERIVED_SCHEMA.names)

CLEANED_LINE_SCHEMA = build_schema(ORDER_LINE_SCHEMA, DERIVED_SCHEMA)
CLEANED_COLUMNS = tuple(CLEANED_LINE_SCHEMA.names)

LINE_UPDATE_SCHEMA = build_schema(
    build_schema(
        update_id=LongType(), load_date=DateType(), changed_at=TimestampNTZType()
    ),
    ORDER_LINE_SCHEMA,
)

TABLE_SCHEMAS = {
    "order_lines": ORDER_LINE_SCHEMA,
    "raw_order_lines": RAW_LINE_SCHEMA,
    "line_updates": LINE_UPDATE_SCHEMA,
    "export_files": build_schema(
        file_id=LongType(), file_name=TEXT, content=BinaryType()
    ),
    "line_deletions": build_schema(
        deletion_id=LongType(),
        load_date=DateType(),
        deleted_at=TimestampNTZType(),
        row_id=LongType(),
    ),
    "file_deliveries": build_schema(
        file_id=LongType(),
        file_name=TEXT,
        received_at=TimestampNTZType(),
        content=BinaryType(),
    ),
    "customer_accounts": build_schema(
        customer_id=TEXT, customer_name=TEXT, segment=TEXT
    ),
    "product_catalog": build_schema(
        product_id=TEXT, product_name=TEXT, category=TEXT, sub_category=TEXT
    ),
    "subcategory_terms": build_schema(
        id_prefix=TEXT,
        category=TEXT,
        sub_category=TEXT,
        min_price=MONEY,
        max_price=MONEY,
        discount_sd=DoubleType(),
        base_margin=DoubleType(),
    ),
    "ship_modes": build_schema(
        ship_mode=TEXT,
        weight=DoubleType(),
        min_days=IntegerType(),
        max_days=IntegerType(),
    ),
    "territories": build_schema(
        state=TEXT, region=TEXT, country=TEXT, cities=ArrayType(TEXT)
    ),
}
