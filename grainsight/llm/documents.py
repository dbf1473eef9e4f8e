"""Key, filter and deduplicate documents while preserving any additional columns.

IDs may be null or duplicated, so a document's key combines its ID with a hash of its text. The key
depends only on the row, so it is deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnull, struct, xxhash64

from grainsight.llm.text import text_or_empty
from grainsight.operators.joins import lookup
from grainsight.runtime import materialize_with_aggregate


def document_key() -> Column:
    """Build the ``doc`` key column: a non-null struct that sorts by ``doc_id``, nulls last."""
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("doc")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the ``doc`` key and a ``row`` struct of all input columns, avoiding collisions with internal columns."""
    return docs.select(document_key(), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose key is in the ``doc`` column of ``excluded_docs``, leaving the rest unchanged."""
    return lookup(
        to_keyed_rows(docs),
        excluded_docs.select("doc").distinct(),
        ["doc"],
        "left_anti",
    ).select("row.*")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one row per ID and text, breaking ties by the row's smallest string representation.

    Unlike ``dropDuplicates``, this shuffles the text of duplicate rows only.
    """
    keyed_rows = to_keyed_rows(docs)
    duplicate_keys, duplicate_count = materialize_with_aggregate(
        keyed_rows.groupBy("doc").count().filter("count > 1").select("doc"), count("*")
    )
    if not duplicate_count:
        return docs
    deduplicated_rows = (
        lookup(keyed_rows, duplicate_keys, ["doc"], "left_semi")
        .groupBy("doc")
        .agg(expr("min_by(row, string(row)) AS row"))
    )
    return exclude_documents(docs, duplicate_keys).union(
        deduplicated_rows.select("row.*")
    )
