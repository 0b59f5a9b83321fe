"""Scalar helpers over columns: missing tests, number parsing, rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain number: optional sign, digits with at most one decimal point (at
# least one digit overall), optional exponent.  Surrounding ASCII white space
# is trimmed before matching.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_ASCII_BLANKS = " \t\n\r\f\u000b"


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_missing(col: Column, dtype: T.DataType) -> Column:
    """NULL, or NaN for floating columns."""
    if is_floating(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def present(col: Column, dtype: T.DataType) -> Column:
    """The value, or NULL when it is missing (NaN counts as missing)."""
    if is_floating(dtype):
        return F.when(~F.isnan(col), col)
    return col


def parse_number(text: Column) -> Column:
    """Parse text as a double after trimming ASCII blanks; NULL if not a plain number."""
    trimmed = F.trim(text, F.lit(_ASCII_BLANKS))
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def render_double(col: Column) -> Column:
    """Plain decimal text with at least one fractional digit: 49.0, 147500.0."""
    dec = col.try_cast(T.DecimalType(38, 17)).cast("string")
    stripped = F.regexp_replace(dec, "0+$", "")
    plain = F.when(stripped.endswith("."), F.concat(stripped, F.lit("0"))).otherwise(stripped)
    return F.when(col.isNull() | F.isnan(col), F.lit(None).cast("string")).when(
        dec.isNotNull(), plain
    ).otherwise(F.format_string("%.1f", col))


def utc_date(col: Column) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def render_timestamp(col: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' in UTC, fractions only when non-zero."""
    micros = F.pmod(F.unix_micros(col), F.lit(86_400_000_000))
    second = F.floor(micros / 1_000_000)
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    base, part = F.concat_ws(" ", utc_date(col).cast("string"), clock), micros % 1_000_000
    return F.when(col.isNotNull(), F.when(part == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(part.cast("string"), 6, "0"))))


def render_value(col: Column, dtype: T.DataType) -> Column:
    """Text form of a value of type ``dtype`` for previews and examples."""
    if isinstance(dtype, T.StringType):
        return col
    if is_floating(dtype):
        return render_double(col.cast("double"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return render_timestamp(col)
    if isinstance(dtype, T.DecimalType):
        return col.cast("string")
    return col.cast("string")
