"""Near-duplicate document grouping and removal with MinHash and an LSH forest."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, first, monotonically_increasing_id

from grainsight.llm import lsh_forest
from grainsight.llm.components import connected_components, with_component
from grainsight.llm.crowd_check import find_missed_links
from grainsight.llm.documents import (
    deduplicate_documents,
    document_key,
    exclude_documents,
)
from grainsight.llm.groups import with_group_totals
from grainsight.llm.text import text_or_empty
from grainsight.operators.joins import ROWS_PER_PAIRED_SALT_BUCKET, lookup, salted_join
from grainsight.runtime import materialize


def group_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8, trees: int = 24
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, the document key ``doc`` and the group's smallest key
    ``first`` for each row.

    Shingles are sequences of ``shingle_words`` whitespace-separated words, with A-Z lower-cased; a shorter text
    is a single shingle. Documents are linked if their full shingle sets have a Jaccard similarity of at least
    ``threshold``, and ``component_id`` is the smallest id in the connected component. Identical sets are always
    linked. A pair with similarity ``s`` is missed with probability ``(1 - s ** 4) ** trees``, regardless of how
    many other documents resemble it: three in a million at the defaults. Lower thresholds need more trees.

    Null texts and texts without words have empty sets and no links, and texts are not truncated. Rows with
    duplicate ids are each grouped by their own text. Null ids sort last, so ``component_id`` is null only if
    all ids in the group are null. Extra columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    signatures = materialize(lsh_forest.compute_signatures(texts, shingle_words, trees))
    # Collapse identical shingle sets into one node before generating pairs. Materializing keeps node ids stable.
    nodes = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(
            F.min("doc").alias("doc"),
            first("regions").alias("regions"),
            first("tails").alias("tails"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    components = _find_duplicate_components(
        nodes, texts, shingle_words, Fraction(threshold).limit_denominator()
    )
    canonical_keys = with_group_totals(
        with_component(nodes.select("node", "set_hash", "doc"), components),
        ["component"],
        "min(doc) AS first",
    )
    return (
        salted_join(
            signatures.select("doc", "n_shingles", "set_hash"),
            canonical_keys.select("set_hash", "first"),
            ["set_hash"],
        )
        .withColumn("first", coalesce("first", "doc"))
        .selectExpr(
            "doc.doc_id", "n_shingles", "first.doc_id AS component_id", "doc", "first"
        )
    )


def remove_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by :func:`group_near_duplicates`.

    Ties are broken by a hash of the text, and rows with the same id and text are deduplicated.
    """
    return exclude_documents(
        deduplicate_documents(docs),
        group_near_duplicates(docs, **options).filter("doc != first"),
    )


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    bucket_entries = lsh_forest.find_shared_buckets(nodes)
    dense_clusters = lsh_forest.find_dense_clusters(bucket_entries)
    candidates = (
        lsh_forest.generate_candidate_pairs(bucket_entries)
        .union(dense_clusters.filter("node != hub"))
        .distinct()
    )

    # Full shingle sets are larger than their texts, so compute them only for nodes that have candidates.
    candidate_nodes = nodes.select("doc", "node").join(
        bucket_entries.select("node").distinct().hint("merge"), "node"
    )
    candidate_texts = (
        lookup(texts, candidate_nodes, ["doc"], "inner")
        .select("node", "text")
        .distinct()
    )
    shingle_sets = materialize(
        lsh_forest.compute_shingle_sets(candidate_texts, shingle_words)
    )

    components = connected_components(
        _verify_candidates(materialize(candidates), shingle_sets, threshold)
    )
    return connected_components(
        components.union(
            find_missed_links(
                with_component(dense_clusters, components), shingle_sets, threshold
            )
        )
    )


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity meets the threshold.

    Only the join on ``other`` is salted: it may be a hub, so it is the only key that can be skewed.
    """
    return (
        salted_join(
            candidates,
            shingle_sets.toDF("other", "others"),
            ["other"],
            "inner",
            rows_per_slice=ROWS_PER_PAIRED_SALT_BUCKET,
        )
        .join(shingle_sets.hint("merge"), "node")
        .filter(
            f"size(array_intersect(shingles, others)) * {threshold.numerator + threshold.denominator}L"
            f" >= (size(shingles) + size(others)) * {threshold.numerator}L"
        )
        .select("node", "other")
    )
