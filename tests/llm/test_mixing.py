import random
from collections import Counter, defaultdict

import pytest

from grainsight.llm import mixing
from tests.builders import create_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, spaced_words
from tests.support import assert_rows_equal, collect_rows

CORPUS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight int"


def make_corpus() -> list[tuple]:
    rng = random.Random(7)
    sources = rng.choices(
        ["hot", "b", "Z", "é", None, "tiny"], [200, 90, 90, 60, 60, 1], k=3000
    )
    rows = [
        (i, "w " * rng.randint(1, 40), source) for i, source in enumerate(sources, 1000)
    ]
    return [
        *rows,
        *((*row, "b") for row in EDGE_CASE_ROWS),
        (1, "w\n" * 100_000, "hot"),
        (2, "", "wordless"),
    ]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    weights = mixing.assign_cyclic_weights(
        documents(spark, make_corpus(), CORPUS_SCHEMA)
    )
    assert dict(collect_rows(weights)) == {
        "Z": 1,
        "b": 2,
        "hot": 3,
        "tiny": 1,
        "wordless": 2,
        "é": 3,
        None: 1,
    }


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(spark):
    word_counts = {"large": 860, "small": 10, "medium": 120, "unweighted": 10}
    sizes = mixing.compute_document_sizes(
        documents(
            spark,
            [(1, "w " * n, source) for source, n in word_counts.items()],
            CORPUS_SCHEMA,
        )
    )
    weights = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("large", 1), ("small", 2), ("medium", 1), ("absent", 5)],
    )
    plan = mixing.plan_mix(sizes, weights, budgets=[1, 9]).select(
        "budget", "source", "target"
    )
    assert_rows_equal(
        plan.filter("budget = 1").drop("budget"),
        zip(word_counts, (610.0, 30.0, 360.0, 0.0)),
    )
    assert_rows_equal(
        plan.filter("budget = 9").drop("budget"),
        zip(word_counts, (2580.0, 30.0, 360.0, 0.0)),
    )


@pytest.mark.parametrize("bucket_bits", [4, 12])
def test_threshold_samples_match_sort_by_hash_and_are_nested_across_budgets(
    spark, monkeypatch, bucket_bits
):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", bucket_bits)
    sizes = mixing.compute_document_sizes(
        documents(spark, make_corpus(), CORPUS_SCHEMA)
    )
    assert_rows_equal(
        sizes.drop("draw"),
        [(i, source, len(spaced_words(text))) for i, text, source in make_corpus()],
    )
    plan = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes), budgets=[0.1, 1.0]
    )

    copies_by_hash = {}
    for budget in (0.1, 1.0):
        rows_by_source = defaultdict(list)
        for row in sorted(
            mixing.allocate_copies(sizes, plan, budget=budget).collect(),
            key=lambda row: row.draw or 0,
        ):
            assert (
                copies_by_hash.get(row.draw, 0) <= row.copies <= (3 if row.size else 0)
            )
            copies_by_hash[row.draw] = row.copies
            rows_by_source[row.source].append(row)
        sources = [rows[0] for rows in rows_by_source.values()]
        assert sum(row.target for row in sources) == pytest.approx(
            budget * sum(row.source_size for row in sources)
        )
        for rows in rows_by_source.values():
            size_by_hash = Counter()
            for row in rows:
                size_by_hash[row.draw] += row.size
            cumulative_sizes = [0]
            for size in list(size_by_hash.values()) * 3:
                cumulative_sizes.append(cumulative_sizes[-1] + size)
            min_error = min(abs(total - rows[0].target) for total in cumulative_sizes)
            assert abs(
                sum(row.size * row.copies for row in rows) - rows[0].target
            ) == pytest.approx(min_error)


def test_apply_mix_replicates_full_rows_regardless_of_partitioning(spark, no_broadcast):
    docs = documents(spark, make_corpus(), CORPUS_SCHEMA)
    sizes = mixing.compute_document_sizes(docs.repartition(7))
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes))
    mixed_rows = collect_rows(mixing.apply_mix(docs, plan))
    assert set(mixed_rows) < set(collect_rows(docs))
    allocations = mixing.allocate_copies(sizes, plan).collect()
    assert Counter(row[0] for row in mixed_rows) == Counter(
        row.doc_id for row in allocations for _ in range(row.copies)
    )


def test_empty_input_produces_empty_mix(spark):
    docs = documents(spark, [], CORPUS_SCHEMA)
    sizes = mixing.compute_document_sizes(docs)
    assert mixing.apply_mix(
        docs, mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes))
    ).isEmpty()
