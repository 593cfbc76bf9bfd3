"""Lossless reading and writing of UTF-8 CSV files with a header.

Spark's defaults would trim whitespace, treat backslashes as escapes, split records at quoted line
breaks and truncate timestamps to milliseconds. Schema inference would drop leading zeros from codes.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfspark.schemas import AMOUNT_COLUMNS
from shelfspark.sources.filesystem import Location, escape_glob

# Quotes are escaped by doubling. Without charToEscapeQuoteEscaping, the reader drops NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Multiline CSV is not splittable, so cap the file size to keep reads parallel.
_ROWS_PER_FILE = 1_000_000

# Spark reads a field as null if it equals nullValue, which defaults to the empty string. With a
# sentinel made of Unicode noncharacters, a missing field is still null, but "" stays an empty string.
_UNUSED_SENTINEL = "\uffff\ufdd0\uffff"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files, overwriting any previous export.

    Raises:
        FileExistsError: If ``path`` contains anything other than a previous export.
    """
    Location(df.sparkSession, path).require_replaceable()
    timestamp_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    # Casting to string includes fractional seconds only when they are nonzero.
    formatted_df = df.withColumns(
        {name: F.col(name).cast("string") for name in timestamp_cols}
    )
    formatted_df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = False
) -> DataFrame:
    """Read CSV written by ``write_csv``, failing if the header or a value does not match ``schema``.

    Empty strings are read as null, as in other CSV tools, unless ``keep_empty_text`` is set.
    """
    null_value = _UNUSED_SENTINEL if keep_empty_text else ""
    return _read_csv_strict(
        spark, path, schema, multiLine=True, lineSep="\n", nullValue=null_value
    )


def read_external_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_cols: Collection[str] = (),
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read CSV from an external tool, accepting any line ending and column order.

    The result has the columns of ``schema``, of which only ``optional_cols`` may be missing.
    Amount columns declared as longs accept values like ``5500.0`` and stay exact 64-bit integers;
    if any value has a nonzero fractional part, all of these columns are cast to double.

    Large files are read in parallel, unless quoted line breaks make them unsplittable.
    """
    header = spark.read.options(**_CSV_OPTIONS).csv(escape_glob(path)).columns
    available_schema = select_available_fields(schema, header, optional_cols, path)
    column_types = {field.name: field.dataType for field in available_schema}
    amount_cols = [
        name for name in AMOUNT_COLUMNS if column_types.get(name) == LongType()
    ]
    column_types |= dict.fromkeys(amount_cols, StringType())
    file_fields = [
        StructField(name, column_types.get(name, StringType())) for name in header
    ]
    lines_df = spark.read.text(escape_glob(path))
    options = {
        "multiLine": not lines_df.filter(
            """regexp_count(value, '"') % 2 = 1"""
        ).isEmpty(),
        "nullValue": _UNUSED_SENTINEL if keep_empty_text else "",
    }
    df = _read_csv_strict(spark, path, StructType(file_fields), **options).select(
        *available_schema.names
    )
    return _cast_numeric_columns(df, amount_cols) if amount_cols else df


def _cast_numeric_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast string columns to bigint if that is lossless for all of them, otherwise to double."""
    long_casts = {
        name: F.col(name).try_cast("decimal(19)").try_cast("bigint") for name in columns
    }
    double_casts = {name: F.col(name).cast("double") for name in columns}
    is_lossy = ~F.struct(*long_casts.values()).eqNullSafe(
        F.struct(*double_casts.values())
    )
    return df.withColumns(long_casts if df.filter(is_lossy).isEmpty() else double_casts)


def select_available_fields(
    schema: StructType,
    available_cols: Collection[str],
    optional_cols: Collection[str],
    path: str,
) -> StructType:
    """Restrict ``schema`` to ``available_cols``, raising if a required column is missing."""
    missing_cols = [
        name
        for name in schema.names
        if name not in available_cols and name not in optional_cols
    ]
    if missing_cols:
        raise ValueError(
            f"The table at {path} lacks the columns {', '.join(missing_cols)}."
        )
    return StructType([field for field in schema if field.name in available_cols])


def _read_csv_strict(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST", **options)
        .csv(escape_glob(path))
    )
