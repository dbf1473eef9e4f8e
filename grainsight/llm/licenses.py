"""Detect license notices with an exact set-similarity join between text blocks and templates.

Tokens are word bigrams, ranked by ascending corpus frequency. The length, prefix and positional filters of
Xiao et al. (2008) prune only blocks that cannot reach the threshold. The implementation uses only built-in
Spark functions.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    col,
    collect_set,
    expr,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from grainsight.llm.documents import document_key
from grainsight.llm.license_templates import TEMPLATES, Template
from grainsight.llm.text import (
    tokenize_words,
    window_to_shingle,
    text_or_empty,
    sliding_word_windows,
)
from grainsight.operators.joins import lookup, salted_join
from grainsight.runtime import materialize

_WORDS_PER_TOKEN = 2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` for each row, with matches sorted by position.

    Matching ignores ASCII punctuation and case, so line breaks and comment markers have no effect. Blocks overlap
    by half, so any passage up to twice the length of the longest template fits within a single block. A block
    matches a template if it contains at least a ``threshold`` fraction of the template's distinct bigrams. A
    phrase template requires all of its bigrams in sequence and produces one match per occurrence.

    Each match has ``first_word`` and ``last_word`` (zero-based), ``label``, ``containment`` and ``phrase``. Null
    and empty texts have no words and no matches, and texts are never truncated. Duplicate rows and null ids are
    processed normally, other columns are ignored, and empty input produces empty output.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "A scan needs a template, and a threshold above 0 and at most 1."
        )
    spark = docs.sparkSession
    tokenized_templates = _tokenize_templates(spark, templates)
    vocabulary = sorted(
        {token for template in tokenized_templates for token in template.tokens}
    )
    stride = 2 * max(len(template.tokens) + 1 for template in tokenized_templates)

    positions_df = materialize(_places(docs, vocabulary))
    hits_df = positions_df.filter("token IS NOT NULL")
    token_counts = dict(hits_df.groupBy("token").count().collect())
    ranks = {
        token: rank
        for rank, token in enumerate(
            sorted(vocabulary, key=lambda token: token_counts.get(token, 0))
        )
    }

    ranked_hits_df = lookup(
        hits_df,
        _create_literal_df(spark, list(ranks.items()), "token", "rank"),
        ["token"],
        "inner",
    )
    matches_df = _find_matches(
        _group_hits_into_blocks(ranked_hits_df, stride),
        _build_prefix_index(spark, tokenized_templates, ranks, threshold),
    )
    return salted_join(
        positions_df.filter("position = 0").select("doc", "n_words"),
        matches_df,
        ["doc"],
    ).selectExpr("doc.doc_id", "n_words", "coalesce(matches, array()) AS matches")


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> list[Row]:
    """Tokenize the templates with the same expressions as the corpus, keeping ``tokens`` in text order."""
    tokens = transform(
        sliding_word_windows("words", _WORDS_PER_TOKEN),
        lambda window: window_to_shingle(window, _WORDS_PER_TOKEN),
    )
    tokenized_templates = (
        _create_literal_df(spark, templates, *Template._fields)
        .withColumn("words", tokenize_words(text_or_empty()))
        .select("label", "phrase", array_compact(tokens).alias("tokens"))
        .collect()
    )
    if not all(template.tokens for template in tokenized_templates):
        raise ValueError(f"A template needs at least {_WORDS_PER_TOKEN} words.")
    return tokenized_templates


def _places(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return the ``position`` of every template ``token`` in each document. This is the only scan of the corpus.

    Other tokens cannot contribute to containment. Position 0 is always kept so that every document is reported.
    """
    return (
        docs.select(document_key(), tokenize_words(text_or_empty()).alias("words"))
        .select(
            "doc",
            size("words").cast("long").alias("n_words"),
            sliding_word_windows("words", _WORDS_PER_TOKEN).alias("runs"),
        )
        .select("doc", "n_words", posexplode_outer("runs").alias("position", "run"))
        .withColumns(
            {
                "position": expr("coalesce(position, 0)"),
                "pair": window_to_shingle(col("run"), _WORDS_PER_TOKEN),
            }
        )
        .select(
            "doc",
            "n_words",
            "position",
            when(col("pair").isin(vocabulary), col("pair")).alias("token"),
        )
        .filter("token IS NOT NULL OR position = 0")
    )


def _group_hits_into_blocks(hits_df: DataFrame, stride: int) -> DataFrame:
    """Group ``hits`` into overlapping blocks of two strides, with their sorted distinct ranks as ``tokens``."""
    return (
        hits_df.withColumn(
            "block",
            expr(f"explode(array(position div {stride}, position div {stride} - 1))"),
        )
        .filter("block >= 0")
        .groupBy("doc", "block")
        .agg(collect_set(struct("position", "rank")).alias("hits"))
        .withColumn("tokens", expr("sort_array(array_distinct(hits.rank))"))
    )


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[Row],
    ranks: Mapping[str, int],
    threshold: float,
) -> DataFrame:
    """Return one row per prefix token: a template's k + 1 rarest tokens, where a match may be missing up to k."""
    entries = []
    for template_id, template in enumerate(templates):
        rank_sequence = [ranks[token] for token in template.tokens]
        distinct_ranks = sorted(set(rank_sequence))
        min_overlap = math.ceil(
            len(distinct_ranks)
            * (1 if template.phrase else Fraction(threshold).limit_denominator())
        )
        entries.append(
            (
                template_id,
                template.label,
                template.phrase,
                rank_sequence,
                distinct_ranks,
                min_overlap,
            )
        )
    templates_df = _create_literal_df(
        spark, entries, "template", "label", "phrase", "in_order", "members", "needed"
    )
    return templates_df.selectExpr(
        "*",
        "posexplode(slice(members, 1, size(members) - needed + 1)) AS (member_place, rank)",
    )


def _find_matches(blocks_df: DataFrame, prefix_index_df: DataFrame) -> DataFrame:
    """Join blocks to the prefix index, filter and verify the candidates, and collect ``matches`` per document."""
    verified_df = (
        lookup(
            blocks_df.selectExpr("*", "posexplode(tokens) AS (place, rank)"),
            prefix_index_df,
            ["rank"],
            "inner",
        )
        # Length filter, then positional filter: enough tokens must remain, starting at the shared token.
        .filter("size(tokens) >= needed AND size(tokens) - place >= needed")
        # Deduplicate candidate pairs by keeping only the row for their first shared prefix token.
        .filter("NOT arrays_overlap(slice(members, 1, member_place), tokens)")
        .withColumn("overlap", size(array_intersect("members", "tokens")))
        .filter("overlap >= needed")
    )
    phrase_matches_df = (
        verified_df.filter("phrase")
        .selectExpr("*", "explode(hits.position) AS first_word")
        .filter(
            "forall(sequence(0, size(in_order) - 1),"
            " i -> exists(hits, hit -> hit.position = first_word + i AND hit.rank = in_order[i]))"
        )
        .withColumn(
            "last_word", expr(f"first_word + size(in_order) + {_WORDS_PER_TOKEN - 2}")
        )
    )
    notice_matches_df = (
        verified_df.filter("NOT phrase")
        .withColumn(
            "shared",
            expr("filter(hits, hit -> array_contains(members, hit.rank)).position"),
        )
        .selectExpr(
            "*",
            "array_min(shared) AS first_word",
            f"array_max(shared) + {_WORDS_PER_TOKEN - 1} AS last_word",
        )
    )
    match_expr = "struct(first_word, last_word, label, overlap / size(members) AS containment, phrase) AS match"
    return (
        phrase_matches_df.selectExpr("doc", match_expr)
        .union(notice_matches_df.selectExpr("doc", match_expr))
        .groupBy("doc")
        .agg(sort_array(collect_set("match")).alias("matches"))
    )


def _create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], *column_names: str
) -> DataFrame:
    """Build a DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers on the executors."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in zip(column_names, row)))
        for row in rows
    )
    return spark.range(0, 1, 1, 1).select(inline(array(*structs)))
