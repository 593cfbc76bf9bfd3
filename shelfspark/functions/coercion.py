"""Strict type coercion for numbers, timestamps and booleans stored as strings.

Spark's built-in casts are too lenient for an audit: they accept ``NaN``, ``1d``, a bare year as a
timestamp and ``y`` as true.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, StringType

_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_CLEAN_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?"

# Values treated as true in a flag column.
_TRUE_PATTERN = "(?i:true|1|yes)"


def _build_padded_pattern(pattern: str) -> str:
    return rf"^{_PADDING_PATTERN}({pattern}){_PADDING_PATTERN}\z"


def _extract_full_match(col_name: str, pattern: str) -> Column:
    return F.regexp_extract(col_name, _build_padded_pattern(pattern), 1)


def coerce_number(df: DataFrame, col_name: str) -> Column:
    """Parse strings as doubles and keep numeric types. Invalid strings and NaN become null."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, StringType):
        # Adding zero normalises -0.0 to 0.0, so both are stored identically.
        return _extract_full_match(col_name, _NUMBER_PATTERN).try_cast("double") + 0.0
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(~F.isnan(col_name), F.col(col_name))
    return F.col(col_name)


def coerce_timestamp(df: DataFrame, col_name: str) -> Column:
    """Cast to ``timestamp_ntz``. Strings other than a valid ``YYYY-MM-DD HH:MM:SS`` become null."""
    is_string = isinstance(df.schema[col_name].dataType, StringType)
    return (
        _extract_full_match(col_name, _TIMESTAMP_PATTERN)
        if is_string
        else F.col(col_name)
    ).try_cast("timestamp_ntz")


def coerce_clean_timestamp(df: DataFrame, col_name: str) -> Column:
    """Parse a clean line's timestamp, allowing a ``T`` separator and fractional seconds.

    Cleaning guarantees a timestamp on every line, so an unparseable string raises an error.
    """
    if not isinstance(df.schema[col_name].dataType, StringType):
        return coerce_timestamp(df, col_name)
    error_message = F.format_string(
        f"The {col_name} of a clean line cannot be read: %s", col_name
    )
    timestamp = _extract_full_match(col_name, _CLEAN_TIMESTAMP_PATTERN).try_cast(
        "timestamp_ntz"
    )
    return F.coalesce(timestamp, F.raise_error(error_message))


def coerce_boolean(df: DataFrame, col_name: str) -> Column:
    """Parse ``true``, ``1`` and ``yes`` as true, ignoring case and surrounding whitespace.

    All other values, including null, become false.
    """
    flag = F.col(col_name)
    if not isinstance(df.schema[col_name].dataType, BooleanType):
        flag = flag.cast("string").rlike(_build_padded_pattern(_TRUE_PATTERN))
    return F.coalesce(flag, F.lit(False))
