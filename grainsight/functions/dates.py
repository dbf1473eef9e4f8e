"""Parse and format the date formats used by publishers. A month is represented by its first day."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    lit,
    month,
    replace,
    to_date,
    trunc,
    when,
    year,
)

from grainsight.functions.names import ColumnOrName, column

DateLike = date | str

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MONTH_LABEL_PATTERN = rf"\A(?i:{'|'.join(_MONTHS)}) {_YEAR_PATTERN}\z"
_PERIOD_CODE_PATTERN = rf"\A{_YEAR_PATTERN}M(?:0[1-9]|1[0-2])\z"
_ISO_MONTH_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9]{{2}}(?:-[0-9]{{2}})?\z"


def as_date(day: DateLike) -> date:
    """Convert a job parameter, given as a date or an ISO string, to a date."""
    return date.fromisoformat(day) if isinstance(day, str) else day


def parse_period_code(text: ColumnOrName) -> Column:
    """Parse a period code such as ``2010M01`` as a date, or return null if it is invalid."""
    text = column(text)
    return when(
        text.rlike(_PERIOD_CODE_PATTERN), replace(text, lit("M"), lit("-")).cast("date")
    )


def parse_month_label(text: ColumnOrName) -> Column:
    """Parse a case-insensitive label such as ``Nov 2022`` as a date, or return null if it is invalid."""
    text = column(text)
    return when(text.rlike(_MONTH_LABEL_PATTERN), to_date(text, "MMM yyyy"))


def parse_iso_month(text: ColumnOrName) -> Column:
    """Parse ``2010-01`` or ``2010-01-01`` as a date. Other formats and nonexistent dates become null."""
    text = column(text)
    return when(text.rlike(_ISO_MONTH_PATTERN), text.try_cast("date"))


def format_month_label(day: ColumnOrName) -> Column:
    """Format a date as a month label such as ``Nov 2022``."""
    return date_format(column(day), "MMM yyyy")


def shift_month_start(day: ColumnOrName, months: Column | int) -> Column:
    """Truncate ``day`` to the start of its month and add ``months``."""
    return add_months(trunc(column(day), "month"), months)


def month_number(day: ColumnOrName) -> Column:
    """Return a sequential calendar month index, for window frames that must account for missing months."""
    day = column(day)
    return year(day) * 12 + month(day)


def cast_year(text: ColumnOrName) -> Column:
    """Cast a four-digit year to an int. Other strings, such as the range ``2004-2006``, become null."""
    text = column(text)
    return when(text.rlike(r"\A[0-9]{4}\z"), text.cast("int"))
