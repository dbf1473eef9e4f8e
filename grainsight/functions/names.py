"""Quote and normalize source column names, which may contain dots, brackets and commas."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Format names as a comma-separated list of quoted Spark SQL identifiers."""
    return ", ".join(map(quoted, names))


def text_literal(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string as a literal column name."""
    return expr(quoted(value)) if isinstance(value, str) else value


def snake_case(label: str) -> str:
    """Convert a label to a snake_case column name, e.g. ``Oils & Meals`` to ``oils_meals``."""
    return re.sub(r"\W+", "_", label.lower()).strip("_")
