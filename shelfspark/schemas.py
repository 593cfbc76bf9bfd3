"""Explicit schemas for all stored tables. Readers in this library never use schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()
_BINARY = BinaryType()


def _build_schema(*fields: StructField, **types: DataType) -> StructType:
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


def with_types(schema: StructType, types: dict[str, DataType]) -> StructType:
    """Return a copy of ``schema`` with the given column types replaced, preserving column order."""
    return _build_schema(
        **{field.name: types.get(field.name, field.dataType) for field in schema}
    )


# Product clustering features, in feature vector order.
FEATURES = (
    "total_quantity_sold",
    "total_revenue",
    "transaction_count",
    "average_price",
    "average_quantity_per_transaction",
    "revenue_per_transaction",
    "active_days",
    "monthly_cv",
)

LOG_FILES = _build_schema(path=_STRING, modified_at=_TIMESTAMP_NTZ, content=_BINARY)

LOG_UPLOADS = _build_schema(
    upload_id=_LONG, path=_STRING, uploaded_at=_TIMESTAMP_NTZ, content=_BINARY
)

FILE_VERSIONS = _build_schema(path=_STRING, upload_id=_LONG, uploaded_at=_TIMESTAMP_NTZ)

FILE_STATES = _build_schema(
    *FILE_VERSIONS, n_uploads=_LONG, is_removed=_BOOLEAN, n_items=_LONG, revenue=_LONG
)

LINES = _build_schema(
    source_file=_STRING,
    station=_STRING,
    transaction_id=_STRING,
    transaction_uid=_STRING,
    transaction_datetime=_TIMESTAMP_NTZ,
    product_code=_STRING,
    product_name=_STRING,
    quantity=_LONG,
    unit_price=_LONG,
    line_total=_LONG,
    line_discount=_LONG,
    is_excise=_BOOLEAN,
)

# Columns of LINES that only record provenance. No job downstream of parsing requires them.
PROVENANCE_COLUMNS = ("source_file", "station", "transaction_id")

# Monetary columns. POS amounts are integers, but amounts cleaned from text can be fractional.
AMOUNT_COLUMNS = ("unit_price", "line_total", "line_discount", "total_revenue")

TEXT_LINES = with_types(LINES, dict.fromkeys(LINES.names, _STRING))

# Lines cleaned from text, with amounts stored as doubles to preserve fractional values.
FRACTIONAL_LINES = with_types(LINES, dict.fromkeys(AMOUNT_COLUMNS, _DOUBLE))

# Clean lines exported by other tools, which use their own timestamp and boolean formats.
EXPORTED_LINES = with_types(
    LINES, {"transaction_datetime": _STRING, "is_excise": _STRING}
)

CLEANING_REPORT = _build_schema(
    rows_in=_LONG,
    duplicates_removed=_LONG,
    missing_removed=_LONG,
    invalid_quantity_removed=_LONG,
    invalid_price_removed=_LONG,
    out_of_scope_year_removed=_LONG,
    rows_out=_LONG,
)

DAILY_PRODUCT_SALES = _build_schema(
    product_code=_STRING,
    product_name=_STRING,
    sale_date=_DATE,
    n_lines=_LONG,
    units=_LONG,
    revenue=_LONG,
    discount=_LONG,
    discounted_lines=_LONG,
    excise_lines=_LONG,
    receipts=_LONG,
)

DAILY_PRODUCT_SALES_BY_FILE = _build_schema(
    LINES["source_file"], *DAILY_PRODUCT_SALES, bucket=_INT
)

DAILY_LINE_COUNTS = _build_schema(sale_date=_DATE, n_lines=_LONG)

DAILY_PRODUCT_LINE_COUNTS = _build_schema(
    sale_date=_DATE,
    bucket=_INT,
    product_code=_STRING,
    product_name=_STRING,
    n_lines=_LONG,
)

MONTHLY_SALES = _build_schema(
    *(field for field in DAILY_PRODUCT_SALES if field.name != "sale_date"),
    bucket=_INT,
    month_start=_DATE,
    weekend_units=_LONG,
    days=_LONG,
)

PRODUCTS = _build_schema(
    product_code=_STRING,
    product_name=_STRING,
    total_quantity_sold=_LONG,
    total_revenue=_LONG,
    transaction_count=_LONG,
    average_price=_DOUBLE,
    average_quantity_per_transaction=_DOUBLE,
    revenue_per_transaction=_DOUBLE,
    active_days=_LONG,
    monthly_cv=_DOUBLE,
    discount_frequency=_DOUBLE,
    average_discount=_DOUBLE,
    sales_frequency_per_day=_DOUBLE,
    recency_days=_LONG,
    weekend_ratio=_DOUBLE,
    is_excise=_BOOLEAN,
)

STORED_PRODUCTS = _build_schema(
    *(
        field
        for field in PRODUCTS
        if field.name not in ("sales_frequency_per_day", "recency_days")
    ),
    last_sale=_DATE,
)

CLUSTERED_PRODUCTS = _build_schema(*PRODUCTS, cluster=_INT, segment_group=_STRING)

LABELS = _build_schema(product_code=_STRING, cluster=_INT)

PROFILES = _build_schema(
    cluster=_INT,
    n_products=_LONG,
    avg_quantity_sold=_DOUBLE,
    avg_revenue=_DOUBLE,
    avg_price=_DOUBLE,
    avg_transaction_count=_DOUBLE,
    avg_qty_per_txn=_DOUBLE,
    avg_revenue_per_txn=_DOUBLE,
    total_revenue=_LONG,
    revenue_share=_DOUBLE,
    segment_group=_STRING,
    revenue_rank=_INT,
)

ASSIGNMENTS = _build_schema(
    product_code=_STRING,
    segment_group=_STRING,
    cluster=_INT,
    distance=_DOUBLE,
    prior_cluster=_INT,
    has_moved=_BOOLEAN,
)

DAILY_SEGMENT_SALES = _build_schema(
    sale_date=_DATE,
    station=_STRING,
    cluster=_INT,
    n_lines=_LONG,
    units=_LONG,
    revenue=_LONG,
    discount=_LONG,
)

MONTHLY_REPORTS = _build_schema(
    product_code=_STRING, report_month=_DATE, division=_STRING, category=_STRING
)

LEAD_TIMES = _build_schema(product_code=_STRING, valid_from=_DATE, lead_time_days=_INT)
