import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from grainsight.llm import packing
from grainsight.llm import text as expressions
from grainsight.llm.bloom import mark_possible_members
from grainsight.llm.components import connected_components
from grainsight.llm.documents import (
    deduplicate_documents,
    document_key,
    exclude_documents,
)
from grainsight.llm.groups import with_group_totals
from grainsight.llm.word_hashes import (
    counts_to_offsets,
    hash_shingles,
    hash_words,
    split_batches,
)
from tests.builders import create_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, plain_words, runs, spaced_words
from tests.support import assert_rows_equal, collect_rows

TEXTS = st.lists(
    st.text("aAbÉé1 \n\x0b\0,_\N{GRINNING FACE}", max_size=40), min_size=1, max_size=6
)


def assert_hashes_one_to_one(
    hashes: np.ndarray, offsets: np.ndarray, expected: list[list]
) -> None:
    assert np.diff(offsets).tolist() == [len(items) for items in expected]
    flattened = [item for items in expected for item in items]
    assert len(set(zip(flattened, hashes))) == len(set(flattened)) == len(set(hashes))


@pytest.mark.parametrize(
    ("pattern", "split"),
    [
        (expressions.ALPHANUMERIC_TOKEN_PATTERN, plain_words),
        (expressions.WHITESPACE_TOKEN_PATTERN, spaced_words),
    ],
)
@given(texts=TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(pattern, split, texts):
    words = hash_words(pa.array(["sliced off", *texts])[1:], pattern)
    assert_hashes_one_to_one(
        words.hashes, words.bounds, [split(text) for text in texts]
    )


@given(texts=TEXTS, width=st.integers(1, 5))
def test_shingles_do_not_cross_document_boundaries(texts, width):
    expected = [
        runs(words, min(width, len(words))) if words else []
        for words in map(spaced_words, texts)
    ]
    assert_hashes_one_to_one(
        *hash_shingles(
            hash_words(pa.array(texts), expressions.WHITESPACE_TOKEN_PATTERN), width
        ),
        expected,
    )


def test_split_batches_limits_batch_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["x" * 3_000_000, "", *["y" * 1000] * 2000]})
    slices = list(split_batches([batch, batch[:0]]))
    assert pa.Table.from_batches(slices) == pa.Table.from_batches([batch])
    assert len(slices[0]) == 1 and max(len(part) for part in slices) < 500


@given(st.lists(st.lists(st.integers(0, 2**62), max_size=5), max_size=5))
def test_integer_packing_round_trips(lists):
    values = np.array([value for part in lists for value in part], np.int64)
    offsets = counts_to_offsets([len(part) for part in lists])
    assert (
        packing.unpack_counts(
            pa.chunked_array([packing.pack_counts(values, offsets)])
        ).tolist()
        == values.tolist()
    )
    low_bytes = packing.unpack_low_bytes(
        pa.chunked_array([packing.pack_low_bytes(values, 5, offsets)]), 5
    )
    assert low_bytes.tolist() == (values % 2**40).tolist()


def test_tokenize_words_lowercases_ascii_only(spark):
    words = documents(spark, EDGE_CASE_ROWS).select(
        expressions.tokenize_words(expressions.text_or_empty())
    )
    assert_rows_equal(words, [(plain_words(text),) for _, text in EDGE_CASE_ROWS])


def test_exclude_and_deduplicate_drop_only_matching_rows_and_preserve_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    excluded_rows = [(None, None), (906, "one id with its first text")]
    remaining_df = exclude_documents(
        docs, documents(spark, excluded_rows).select(document_key())
    )
    assert remaining_df.dtypes == docs.dtypes
    assert_rows_equal(
        remaining_df,
        [row for row in collect_rows(docs) if row[:2] not in excluded_rows],
    )
    assert_rows_equal(deduplicate_documents(docs), set(collect_rows(docs)))


def test_group_totals_spread_skewed_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(0, 30_000, 1, 32).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    totals_df = with_group_totals(
        skewed_df, ["key"], "count(*) AS size", having="size > 1"
    )
    partition_counts = collect_rows(
        totals_df.selectExpr("*", "spark_partition_id() AS task")
        .groupBy("key", "size", "task")
        .count()
    )
    assert {row[:2] for row in partition_counts} == {(-1, 10_000)}
    assert (
        sum(row[3] for row in partition_counts) == 10_000
        and max(row[3] for row in partition_counts) < 4_000
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = mark_possible_members(spark.range(110_000), spark.range(10_000), "id")
    true_positives, false_positives = (
        flagged_df.filter("possible")
        .selectExpr("count_if(id < 10000)", "count_if(id >= 10000)")
        .first()
    )
    assert true_positives == 10_000 and false_positives < 1_000


def test_connected_components_handles_shuffled_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 40)),
        (7, 7),
        (1, 2),
        (2, 1),
        (None, 3),
    ]
    expected = [
        (2, 1),
        *((node, 10) for node in [*range(11, 40), 50]),
        *((node, 100) for node in range(101, 300)),
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "x bigint, y bigint", edges)), expected
    )
