"""Deduplicate lines across documents to remove boilerplate such as menus, footers and notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    expr,
    length,
    lit,
    posexplode_outer,
    split,
    when,
)

from grainsight.llm.documents import document_key, to_keyed_rows
from grainsight.llm.groups import with_group_totals
from grainsight.llm.text import (
    WHITESPACE_TOKEN_PATTERN,
    WHITESPACE,
    lower_ascii,
    text_or_empty,
)
from grainsight.operators.joins import salted_join


def dedup_lines(
    docs: DataFrame, *, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_dropped`` for each row.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and
    A-Z lowercased. If a key has at least ``min_length`` characters and occurs in at least ``min_documents``
    documents, its lines are dropped from all but the document with the smallest id. Other lines are unchanged.

    A null or empty text counts as one empty line. Rows with the same id count as one document, but each gets
    its own result. Rows with a null id also count as one document, which sorts last. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    return _rebuild_texts(docs, min_documents, min_length).select(
        "row.doc_id", "text", "n_lines", "n_dropped"
    )


def remove_repeated_lines(
    docs: DataFrame, *, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in :func:`dedup_lines`, preserving all other columns.

    A row is dropped if removing lines leaves only whitespace. Texts that were already null or empty are unchanged.
    """
    text = when(col("n_dropped") > 0, col("text")).otherwise(col("row.text"))
    updated_row = col("row").withField("text", text).alias("row")
    should_keep = (col("n_dropped") == 0) | col("text").rlike(WHITESPACE_TOKEN_PATTERN)
    return (
        _rebuild_texts(docs, min_documents, min_length)
        .filter(should_keep)
        .select(updated_row)
        .select("row.*")
    )


def _rebuild_texts(docs: DataFrame, min_documents: int, min_length: int) -> DataFrame:
    """Return each original ``row`` along with its ``text`` rebuilt from the retained lines."""
    return (
        salted_join(
            to_keyed_rows(docs),
            _find_duplicate_line_positions(docs, min_documents, min_length),
            ["doc"],
        )
        .select(
            "row",
            _split_lines("row.text").alias("lines"),
            expr("coalesce(dropped, array()) AS dropped"),
        )
        .selectExpr(
            "row",
            r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i]), '\n') AS text",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(dropped)) AS n_dropped",
        )
    )


def _find_duplicate_line_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the ``dropped`` line positions per ``doc``. Lines are shuffled as 128-bit hashes rather than text."""
    line_hashes_df = (
        docs.select(document_key(), _split_lines("text").alias("lines"))
        .select("doc", posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .filter(length("line") >= min_length)
        .withColumn("key", lower_ascii(col("line")))
        .selectExpr(
            "doc", "position", "xxhash64(key) AS high", "xxhash64(1, key) AS low"
        )
    )
    duplicates_df = with_group_totals(
        line_hashes_df,
        ["high", "low"],
        "count(DISTINCT struct(doc.doc_id)) AS n_documents",
        "min(doc.doc_id) AS owner",
        having=f"n_documents >= {int(min_documents)}",
    )
    return (
        duplicates_df.filter("NOT doc.doc_id <=> owner")
        .groupBy("doc")
        .agg(collect_set("position").alias("dropped"))
    )


def _split_lines(column_name: str) -> Column:
    return split(text_or_empty(column_name), "\n")
