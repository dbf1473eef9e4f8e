"""Detect benchmark contamination in a corpus using a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of shingles with their offsets. A document span that
contains enough of this set must contain one of its rarest shingles. Only those shingles are joined to the
corpus, and the window-sized span around each match is then verified.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
)

from grainsight.llm.bloom import mark_possible_members
from grainsight.llm.documents import document_key, exclude_documents
from grainsight.llm.text import (
    tokenize_words,
    window_to_shingle,
    text_or_empty,
    sliding_word_windows,
)
from grainsight.operators.joins import lookup, salted_join
from grainsight.runtime import materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    shingle_words: int = 5,
    containment: float = 1.0,
    max_share: float = 0.05,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids``, ``contaminated`` and ``doc`` for each row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores ASCII punctuation and case. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a document span
    of the same length that contains at least the fraction ``containment`` of its shingles at the same offsets;
    1 requires an exact match. ``spans`` are the merged matches as zero-based, end-exclusive word offsets, and
    ``n_hit`` is the number of words they cover. A document is contaminated if it has at least one span and its
    spans cover at least ``max_share`` of its words.

    Null and empty texts in either table have no words, and texts are never truncated. Duplicate rows and null
    IDs are processed like any other row. Items with a null ID produce hits but are omitted from ``item_ids``,
    and duplicate items are listed once. Other columns are ignored. An empty corpus returns no rows, and an
    empty benchmark produces no hits.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1.")
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words, shingle_words, containment)
    )
    positions = materialize(_places(docs, windows))
    hits = materialize(
        lookup(
            positions.drop("is_first"),
            _get_distinct_tokens(windows),
            ["token"],
            "left_semi",
        ).distinct()
    )
    occurrences = materialize(
        _find_verified_occurrences(
            hits, _build_prefix_index(windows, hits), window_words
        )
    )

    matched_items = (
        salted_join(
            occurrences.select("doc", "window").distinct(),
            windows.select("window", "item_ids"),
            ["window"],
        )
        .select("doc", explode("item_ids").alias("item_id"))
        .groupBy("doc")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    matches = _merge_overlapping_spans(occurrences).join(
        matched_items.hint("merge"), "doc", "left"
    )
    threshold = Fraction(max_share).limit_denominator()
    return (
        salted_join(
            positions.filter("is_first").select("doc", "n_words"), matches, ["doc"]
        )
        .withColumn(
            "n_hit",
            expr(
                "coalesce(aggregate(spans, bigint(0), (n, span) -> n + span.end - span.start), 0)"
            ),
        )
        .selectExpr(
            "doc.doc_id",
            "n_words",
            "n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
            f"n_hit > 0 AND n_hit * {threshold.denominator} >= n_words * {threshold.numerator} AS contaminated",
            "doc",
        )
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags, leaving the rest unchanged."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Return each distinct ``window`` with its ``length``, ``shingles``, minimum overlap (``needed``) and ``item_ids``."""
    threshold = Fraction(containment).limit_denominator()
    return (
        benchmark.select("item_id", tokenize_words(text_or_empty()).alias("words"))
        .filter("size(words) > 0")
        .withColumn("length", least(size("words"), lit(window_words)))
        .withColumn("starts", expr("sequence(1, size(words) - length + 1)"))
        .withColumn(
            "words",
            expr("explode(transform(starts, start -> slice(words, start, length)))"),
        )
        .groupBy("words", "length")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("width", least("length", lit(shingle_words)))
        .selectExpr(
            "unhex(md5(array_join(words, ' '))) AS window",
            "length",
            "width",
            "transform(sequence(1, length - width + 1), i -> array_join(slice(words, i, width), ' ')) AS shingles",
            f"ceil((length - width + 1) * {threshold.numerator}L / {threshold.denominator}) AS needed",
            "item_ids",
        )
    )


def _places(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return every ``position`` whose ``token`` may be a benchmark shingle. This is the only corpus scan.

    Other shingles cannot contribute to an overlap. A Bloom filter drops nearly all of them, which keeps the shuffle
    small even if the benchmark is too large to broadcast. Each row's first position is always kept so that clean
    documents are also reported.
    """
    # Items shorter than a shingle add their own widths, so there are at most ``shingle_words`` distinct widths.
    widths = sorted(
        row.width for row in windows.select("width").distinct().collect()
    ) or [1]
    shingles = array(*(window_to_shingle(col("run"), width) for width in widths))
    all_positions = (
        docs.select(document_key(), tokenize_words(text_or_empty()).alias("words"))
        .select(
            "doc",
            size("words").cast("long").alias("n_words"),
            sliding_word_windows("words", widths[-1]).alias("runs"),
        )
        .select("doc", "n_words", posexplode_outer("runs").alias("position", "run"))
        .select(
            "doc",
            "n_words",
            "position",
            posexplode_outer(shingles).alias("nth_width", "token"),
        )
    )
    return (
        mark_possible_members(all_positions, _get_distinct_tokens(windows), "token")
        .withColumn("is_first", expr("coalesce(position, 0) = 0 AND nth_width = 0"))
        .filter("possible OR is_first")
        .select("doc", "n_words", "position", "token", "is_first")
    )


def _get_distinct_tokens(windows: DataFrame) -> DataFrame:
    return windows.select(explode("shingles").alias("token")).distinct()


def _build_prefix_index(windows: DataFrame, hits: DataFrame) -> DataFrame:
    """Index each window's rarest tokens by corpus frequency, taking one more than a match is allowed to miss."""
    frequencies = hits.groupBy("token").agg(count("*").alias("frequency"))
    tokens = windows.select(
        "window",
        "length",
        "shingles",
        "needed",
        posexplode("shingles").alias("offset", "token"),
    )
    rarity_window = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "token", "offset"
    )
    return (
        lookup(tokens, frequencies, ["token"])
        .withColumn("rarity", row_number().over(rarity_window))
        .filter("rarity <= size(shingles) - needed + 1 AND frequency > 0")
        .drop("rarity", "frequency")
    )


def _find_verified_occurrences(
    hits: DataFrame, prefix_index: DataFrame, window_words: int
) -> DataFrame:
    """Return the ``doc``, ``window``, ``start`` and ``end`` of every verified match."""
    context_window = (
        Window.partitionBy("doc")
        .orderBy("position")
        .rangeBetween(1 - window_words, window_words - 1)
    )
    hits_with_context = hits.withColumn(
        "nearby", collect_list(struct("position", "token")).over(context_window)
    )
    return (
        lookup(hits_with_context, prefix_index, ["token"], "inner")
        .withColumn("start", expr("position - offset"))
        # Apply the length filter, then the positional filter, then verify the exact overlap.
        .filter("size(nearby) >= needed")
        .filter("start >= 0 AND start + length <= n_words")
        .filter(
            "size(filter(nearby, hit -> hit.token = get(shingles, hit.position - start))) >= needed"
        )
        .selectExpr("doc", "window", "start", "start + length AS end")
    )


def _merge_overlapping_spans(occurrences: DataFrame) -> DataFrame:
    span_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.select("doc", "start", "end")
        .distinct()
        .withColumn("opens_span", col("start") > prev_max_end)
        .withColumn("span", count_if("opens_span").over(span_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
