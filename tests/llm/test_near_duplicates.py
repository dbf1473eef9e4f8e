import random
from fractions import Fraction
from itertools import combinations

import pytest

from grainsight.llm import crowd_check, lsh_forest
from grainsight.llm.near_duplicates import group_near_duplicates, remove_near_duplicates
from tests.builders import create_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, runs, spaced_words, text
from tests.support import assert_rows_equal, assert_plan_scalable, collect_rows


def brute_force_near_duplicates(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = [
        set(runs(words, min(width, len(words))) if words else [])
        for words in (spaced_words(t) for _, t in rows)
    ]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    return [
        (
            doc_id,
            len(shingles),
            min(
                (i for (i, _), g in zip(rows, groups) if g == group and i is not None),
                default=None,
            ),
        )
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    ]


def edited(words: list[str], n_edits: int, rng: random.Random) -> str:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        f"edit{rng.random()}" if position in edit_positions else word
        for position, word in enumerate(words)
    )


def make_near_duplicate_clusters() -> list[tuple]:
    """Build rows that form clusters of varied topology, with many pairs close to the similarity threshold."""
    rng = random.Random(5)
    star_words = prose(1, 120)
    centreless_words = prose(2, 60)
    chain_words = prose(3, 400)
    long_words = prose(4, 150_000)
    texts = [
        " ".join(star_words),
        *(edited(star_words, rng.randint(1, 5), rng) for _ in range(150)),
        *(edited(centreless_words, 1, rng) for _ in range(80)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{text(5, 60)} {text(100 + seed, 25)}" for seed in range(60)),
        *["Exact   COPIES of\none line", "exact copies OF one line"] * 40,
        *["two words", "Two Words", "words two", "two", "É", "é"],
        " ".join(long_words),
        " ".join(long_words[:140_000] + prose(6, 10_000)),
        " ".join(long_words[:100_000] + prose(7, 50_000)),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, "two words"), (906, "two")]


def run_group_near_duplicates(spark, rows, **options):
    return group_near_duplicates(documents(spark, rows), **options).select(
        "doc_id", "n_shingles", "component_id"
    )


def test_groups_match_brute_force(spark, whole_plan):
    result = run_group_near_duplicates(
        spark, make_near_duplicate_clusters(), shingle_words=4
    )
    assert_rows_equal(
        result, brute_force_near_duplicates(make_near_duplicate_clusters(), 4)
    )
    assert_plan_scalable(whole_plan(result))


def test_groups_are_independent_of_broadcasts_partitioning_and_tile_size(
    spark, no_broadcast, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(crowd_check, "_MAX_BLOCK_LOAD", 2000)
    assert_rows_equal(
        run_group_near_duplicates(spark, make_near_duplicate_clusters()),
        brute_force_near_duplicates(make_near_duplicate_clusters(), 5),
    )


def test_similarity_threshold_is_inclusive(spark):
    first, second = prose(1, 103), prose(2, 103)
    rows = list(
        enumerate(" ".join(words) for words in (first, first[:83], second, second[:82]))
    )
    assert_rows_equal(
        run_group_near_duplicates(spark, rows, shingle_words=4),
        [(0, 100, 0), (1, 80, 0), (2, 100, 2), (3, 79, 3)],
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicate_rows = [
        (7, text(1, 50)),
        (3, text(1, 49)),
        (3, text(1, 49)),
        (None, text(1, 50)),
    ]
    docs = documents(spark, [*duplicate_rows, *EDGE_CASE_ROWS])
    assert_rows_equal(
        remove_near_duplicates(docs),
        {row for row in collect_rows(docs) if row[1] != text(1, 50)},
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert remove_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        run_group_near_duplicates(spark, [], threshold=0)


def test_large_lsh_bucket_limits_candidates_by_longest_common_prefix(spark):
    hash_suffixes = {
        1: 0x10101010,
        2: 0x10101011,
        3: 0x20101010,
        4: 0x20102010,
        5: 0x30000000,
    }
    first_tree = [(node, 1, suffix, 5) for node, suffix in hash_suffixes.items()]
    second_tree = [
        (node, 2, 0x40404040 if node in (1, 5) else node << 24, 5)
        for node in hash_suffixes
    ]
    small_bucket = [(node, 3, node << 24, 3) for node in (7, 8, 9)]
    entries = create_df(
        spark,
        "node bigint, region bigint, tail int, size bigint",
        first_tree + second_tree + small_bucket,
    )
    pairs = collect_rows(lsh_forest.generate_candidate_pairs(entries))
    assert {(2, 1), (4, 3), (5, 1), (8, 7), (9, 7), (9, 8)} <= set(pairs) and len(
        pairs
    ) <= 2 * 5 + 3


def test_shared_boilerplate_is_pruned_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("A tile was compared.")

    monkeypatch.setattr(crowd_check, "_link_tile", fail_if_called)
    members = spark.range(500).selectExpr("id AS node", "0L AS hub", "id AS component")
    unique_shingles_sql = "transform(sequence(1, 15), i -> 1000 * (node + 1) + i)"
    shingles_df = members.selectExpr(
        "node", f"concat(sequence(1L, 85L), {unique_shingles_sql}) AS shingles"
    )
    assert crowd_check.find_missed_links(members, shingles_df, Fraction(4, 5)).isEmpty()


def test_unlinked_node_is_compared_only_with_members_sharing_its_rare_shingles(
    spark, monkeypatch
):
    captured_candidates = []
    original_tiles = crowd_check._tiles
    monkeypatch.setattr(
        crowd_check,
        "_tiles",
        lambda candidates: captured_candidates.append(candidates)
        or original_tiles(candidates),
    )
    shingles_by_node = {
        node: [*range(96), *range(1000 * node, 1000 * node + 4)]
        for node in range(1, 300)
    }
    shingles_by_node[300] = [*range(86), *shingles_by_node[7][96:], *range(-10, 0)]
    rows = [
        (hub, node, 300 if node == 300 else 1)
        for hub in (1, 2)
        for node in shingles_by_node
    ]
    members = create_df(spark, "hub bigint, node bigint, component bigint", rows)
    shingles_df = create_df(
        spark, "node bigint, shingles array<bigint>", list(shingles_by_node.items())
    )
    assert_rows_equal(
        crowd_check.find_missed_links(members, shingles_df, Fraction(4, 5)), [(300, 1)]
    )
    assert_rows_equal(captured_candidates[0].select("node"), [(7,), (300,)])
