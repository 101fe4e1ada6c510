"""Expressions for parsing raw CSV lines. Fields are never quoted; every comma is a delimiter."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skygauge.functions.columns import ColumnOrName, as_column

# Name of the timestamp column in wide-format files. Any line containing it is treated as a header.
TIME_COLUMN = "datetime"

# Spark's casts also accept "NaN", "1d", tabs and partial dates, so validate the format first.
_NON_DECIMAL_CHAR_PATTERN = "[^-+.0-9eE ]"
_LEADING_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,?\z"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving trailing empty fields."""
    return F.split(line, ",", -1)


def field_count(line: ColumnOrName) -> Column:
    """Count the fields in a line without splitting it."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def is_header(line: ColumnOrName) -> Column:
    """Return whether a line of a wide-format file is a header."""
    return as_column(line).contains(TIME_COLUMN)


def normalize_city(title: Column) -> Column:
    """Convert a header field to a city name: trim it and replace underscores with spaces."""
    return F.replace(F.trim(title), F.lit("_"), F.lit(" "))


def parse_header_cities(line: ColumnOrName) -> Column:
    """Extract the city names from a header line, in column order."""
    return F.transform(
        F.slice(split_fields(line), 2, field_count(line)), normalize_city
    )


def parse_line_timestamp(line: ColumnOrName) -> Column:
    """Parse the first field strictly as ``yyyy-MM-dd HH:mm:ss``; null if malformed or invalid."""
    is_well_formed = F.substring(line, 1, _TIMESTAMP_LENGTH + 1).rlike(
        _LEADING_TIMESTAMP_PATTERN
    )
    return F.when(
        is_well_formed,
        F.substring(line, 1, _TIMESTAMP_LENGTH).try_cast("timestamp_ntz"),
    )


def parse_finite_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, ignoring padding; null if invalid or non-finite."""
    text = as_column(text)
    number = F.when(~text.rlike(_NON_DECIMAL_CHAR_PATTERN), text.try_cast("double"))
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))
