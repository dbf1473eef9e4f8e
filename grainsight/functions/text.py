"""Replace string values by exact match."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, nullif, try_element_at

from grainsight.functions.names import ColumnOrName, column


def sentinel_to_null(text: ColumnOrName, sentinel: str = "..") -> Column:
    """Replace a source's missing-value sentinel with null.

    The sentinel is source-specific: ``NA`` means missing in one file and is a country code in another.
    """
    return nullif(column(text), lit(sentinel))


def recode(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Map values through ``replacements``, leaving unmatched values unchanged."""
    text = column(text)
    if not replacements:
        return text
    replacement_map = create_map(
        *(lit(label) for pair in replacements.items() for label in pair)
    )
    return coalesce(try_element_at(replacement_map, text), text)


def bucket_categories(
    label: ColumnOrName, buckets: Mapping[str, Iterable[str]]
) -> Column:
    """Replace each label with the name of its bucket, leaving unlisted labels unchanged."""
    return recode(
        label,
        {member: bucket for bucket, members in buckets.items() for member in members},
    )
