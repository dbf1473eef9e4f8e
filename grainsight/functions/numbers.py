"""Parse numbers from source strings.

Spark's casts also accept ``NaN``, ``inf``, ``1d`` and ``1e3``. In statistical tables these are
artifacts rather than valid values, so every parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    replace,
    trim,
    when,
)

from grainsight.functions.names import ColumnOrName, column

PLAIN_DECIMAL_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"
_DIGITS_PATTERN = r"\A[0-9]+\z"


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal such as ``13`` or ``-3.2`` as a double, or return null if it is invalid."""
    text = column(text)
    return when(text.rlike(PLAIN_DECIMAL_PATTERN), text.cast("double"))


def parse_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a number with optional thousands separators. Blank strings become null; invalid ones fail the job."""
    text = column(text)
    stripped = _remove_characters(text, ",")
    return when(stripped.rlike(PLAIN_DECIMAL_PATTERN), stripped.cast(data_type)).when(
        trim(text) != "", raise_error(concat(lit("Not a number: "), text))
    )


def is_invalid_number(text: ColumnOrName) -> Column:
    """Check whether :func:`parse_number` would reject the text. Null and blank values are missing, not invalid."""
    return coalesce(
        (trim(column(text)) != "")
        & ~_remove_characters(text, ",").rlike(PLAIN_DECIMAL_PATTERN),
        lit(False),
    )


def parse_number_lenient(text: ColumnOrName, *, strip_sign: bool = False) -> Column:
    """Parse a number with optional thousands separators, or return null. ``strip_sign`` removes all minus signs."""
    return parse_decimal(_remove_characters(text, ",-" if strip_sign else ","))


def parse_censored(text: ColumnOrName) -> Column:
    """Parse like :func:`parse_number_lenient`, treating a censored value such as ``<2.5`` as its bound."""
    return parse_decimal(_remove_characters(text, "<,"))


def parse_count(text: ColumnOrName) -> Column:
    """Parse digits with optional thousands separators as a bigint, or return null if invalid."""
    digits = _remove_characters(text, ",")
    return when(digits.rlike(_DIGITS_PATTERN), digits.try_cast("bigint"))


def _remove_characters(text: ColumnOrName, characters: str) -> Column:
    text = column(text)
    for character in characters:
        text = replace(text, lit(character))
    return text
