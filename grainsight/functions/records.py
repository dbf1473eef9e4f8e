"""Parse records from JSON strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_contains_key,
    size,
    transform,
    when,
    xxhash64,
)

from grainsight.functions.names import ColumnOrName, column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_array(text: ColumnOrName, element_type: str) -> Column:
    """Parse a JSON array, returning null unless the entire string is an array of ``element_type``.

    ``from_json`` accepts a single object as an array and ignores trailing content. To reject both, the
    input is parsed inside the envelope ``{"text": [...], "<hash>": []}``. Only a single complete array keeps
    the envelope valid, and the input cannot forge the end marker because it is the input's own hash.
    """
    text = column(text)
    end_marker = xxhash64(text).cast("string")
    wrapped_json = concat(lit('{"text":['), text, lit('],"'), end_marker, lit('":[]}'))
    parsed = from_json(
        wrapped_json, f"map<string, array<array<{element_type}>>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_envelope(envelope: Column) -> Column:
        elements = get(envelope["text"], 0)
        is_valid = (
            (size(envelope) == 2)
            & (size(envelope["text"]) == 1)
            & map_contains_key(envelope, end_marker)
        )
        return when(
            is_valid & forall(elements, lambda element: element.isNotNull()), elements
        )

    # Wrap the result in a single-element array so the JSON is parsed only once.
    return transform(array(parsed), unwrap_envelope)[0]
