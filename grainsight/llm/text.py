"""Column expressions for tokenizing text into words and shingles."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    translate,
    when,
)

WHITESPACE = " \t\n\x0b\x0c\r"
_NOT_ALPHANUMERIC = "".join(
    chr(code) for code in range(128) if chr(code) not in digits + ascii_lowercase
)


def _build_token_pattern(separators: str) -> str:
    # List characters individually: Java checks them with one table lookup, but tests ranges sequentially.
    return "[^" + "".join(rf"\x{ord(separator):02X}" for separator in separators) + "]+"


# Matches tokens delimited by ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = _build_token_pattern(WHITESPACE)
# Matches runs of ASCII letters, digits and non-ASCII characters. Expects lower-cased text.
ALPHANUMERIC_TOKEN_PATTERN = _build_token_pattern(_NOT_ALPHANUMERIC)


def text_or_empty(name: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave all other characters unchanged."""
    # ``lower`` is several times faster than ``translate``, but would also change non-ASCII letters.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def tokenize_words(text: Column) -> Column:
    """Split text into an array of words, dropping ASCII punctuation and lower-casing A-Z."""
    return regexp_extract_all(lower_ascii(text), lit(ALPHANUMERIC_TOKEN_PATTERN), 0)


def sliding_word_windows(words_col: str, width: int) -> Column:
    """Return a struct of ``width`` consecutive words for each position in an array column, padded with nulls."""
    return arrays_zip(
        *(
            F.slice(words_col, offset + 1, size(words_col)).alias(f"word_{offset}")
            for offset in range(width)
        )
    )


def window_to_shingle(window: Column, width: int) -> Column:
    """Join the first ``width`` words of a :func:`sliding_word_windows` window with spaces; null if it has fewer."""
    words = [window[f"word_{offset}"] for offset in range(width)]
    return when(words[-1].isNotNull(), concat_ws(" ", *words))
