"""Synthetic test documents and pure-Python reference implementations of the library's word tokenizers."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "doc row words lines position token score node first size draw block copies dropped spans text_hash _slice "
    "_salt_0 _right_doc a.b"
).split()

# Null, empty, whitespace-only and punctuation-only texts, null IDs, a duplicate row, and one ID with two texts.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\r"),
    (904, "?!"),
    (None, None),
    (
        None,
        "a text without any id, Élan and ÉLAN, \N{KELVIN SIGN} and \N{GRINNING FACE}\0",
    ),
    (905, "the same row comes twice in here"),
    (905, "the same row comes twice in here"),
    (906, "one id with its first text"),
    (906, "one id with quite another wording"),
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each name in ``COLLIDING_COLUMN_NAMES``."""
    colliding_columns = (lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES)
    return (
        create_df(spark, schema, list(rows))
        .repartition(3)
        .select("*", *colliding_columns)
    )


def prose(seed: int, num_words: int) -> list[str]:
    """Generate random words that share no n-grams with those from another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeghijé", k=rng.randint(3, 11)))
        for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    """Return the words from :func:`prose` joined by spaces."""
    return " ".join(prose(seed, num_words))


def lower_ascii(value: str | None) -> str:
    return (value or "").translate(_LOWER)


def spaced_words(value: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", lower_ascii(value))


def plain_words(value: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower_ascii(value))


def runs(words: list[str], width: int) -> list[tuple]:
    """Return all word n-grams of length ``width``."""
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
