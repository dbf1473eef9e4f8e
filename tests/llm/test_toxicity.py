"""Tests for the toxicity classifier and filter. All "toxic" words here are synthetic."""

import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from grainsight.llm import text_cnn
from grainsight.llm.toxicity import (
    calibrate_thresholds,
    classify_toxicity,
    remove_toxic,
    train_classifier,
)
from tests.builders import create_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows_equal, collect_rows

CORPUS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, toxic int"
VOCABULARY = prose(1, 300)


def make_labeled_examples(
    seed: int, count: int, toxic: list[str], non_toxic: list[str]
) -> tuple[list[str], np.ndarray]:
    """Generate random texts and labels. Each text has one inserted phrase, which is toxic in every fourth text."""
    rng = random.Random(seed)
    labels = (np.arange(count) % 4 == 0).astype(int)
    texts = []
    for label in labels:
        words = rng.choices(VOCABULARY, k=rng.randint(5, 60))
        words.insert(
            rng.randint(0, len(words)), rng.choice(toxic if label else non_toxic)
        )
        texts.append(" ".join(words))
    return texts, labels


@pytest.fixture(scope="module")
def model():
    texts, labels = make_labeled_examples(
        1, 400, ["zorblat", "zorbling", "Quux!"], ["fine"]
    )
    return text_cnn.train(pa.chunked_array([texts]), labels)


def test_model_generalizes_to_unseen_texts_and_inflections(model):
    texts, labels = make_labeled_examples(
        2, 400, ["ZORBLAT", "zorbles", "quux"], ["fine", "unseen"]
    )
    assert np.mean((text_cnn.predict(model, pa.array(texts)) >= 0.5) == labels) >= 0.98


def test_wider_filters_learn_word_order():
    phrases = ["zorb quux"], ["quux zorb", "zorb", "quux", "fine"]
    texts, labels = make_labeled_examples(3, 1000, *phrases)
    word_order_model = text_cnn.train(pa.chunked_array([texts]), labels)
    texts, labels = make_labeled_examples(4, 400, *phrases)
    assert (
        np.mean((text_cnn.predict(word_order_model, pa.array(texts)) >= 0.5) == labels)
        >= 0.95
    )


def test_score_uses_full_text_and_is_independent_of_batching(model, monkeypatch):
    long_text = " ".join(VOCABULARY * 500)
    texts = ["", "quux", "fine", long_text, f"{long_text} quux", ""]
    batch_scores = text_cnn.predict(model, pa.array(texts))
    assert (batch_scores >= 0.5).tolist() == [False, True, False, False, True, False]
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 101)
    assert [
        text_cnn.predict(model, pa.array([text]))[0] for text in texts
    ] == pytest.approx(batch_scores, abs=1e-5)


def test_training_does_not_truncate_long_texts():
    texts = [
        " ".join(VOCABULARY * 500) + " quux",
        "quux",
        "quux a",
        "b quux",
        *VOCABULARY[:60],
    ]
    trained_model = text_cnn.train(
        pa.chunked_array([texts]), np.array([1] * 4 + [0] * 60)
    )
    assert (
        text_cnn.predict(trained_model, pa.array([texts[0], texts[0][:-5]])) >= 0.5
    ).tolist() == [True, False]


def test_training_keeps_one_copy_of_hashed_tokens_in_memory():
    texts = pa.chunked_array([[" ".join(VOCABULARY)] * 10_000])
    labels = np.arange(10_000) % 2
    tracemalloc.start()
    try:
        text_cnn.train(texts, labels, steps=1)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    hashed_bytes = 8 * len(VOCABULARY) * len(texts)
    assert peak_bytes < 2 * hashed_bytes


def test_thresholds_are_calibrated_per_language(spark):
    rows = [
        ("harsh", 0.745, 0),
        ("harsh", 0.9, 1),
        (None, 0.1, 0),
        (None, 0.305, 1),
    ] * 20 + [("rare", 0.9, 0)]
    thresholds = calibrate_thresholds(
        create_df(spark, "lang string, score double, toxic int", rows)
    )
    assert_rows_equal(thresholds, [("harsh", 0.75), (None, 0.3), ("rare", 0.5)])


def test_removes_toxic_rows_and_keeps_edge_case_rows(spark):
    texts, labels = make_labeled_examples(5, 400, ["quux"], ["fine"])
    rows = [(i, text, ("en", "de", None)[i % 3]) for i, text in enumerate(texts)]
    docs = documents(
        spark,
        [
            *rows,
            rows[0],
            (None, "quux", "xx"),
            *((*row, None) for row in EDGE_CASE_ROWS),
        ],
        CORPUS_SCHEMA,
    )
    label_rows = [
        *enumerate(labels[:200].tolist()),
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    filtered_df = remove_toxic(docs, documents(spark, label_rows, LABELS_SCHEMA))
    assert_rows_equal(
        filtered_df, [row for row in collect_rows(docs) if "quux" not in (row[1] or "")]
    )


def test_training_sample_is_deterministic_and_respects_size_limits(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        text_cnn, "train", lambda texts, labels: samples.append(texts.to_pylist())
    )
    docs = documents(spark, [(i, f"{i:010d}") for i in range(100)])
    labels = spark.range(1000).selectExpr("id AS doc_id", "1 AS toxic")
    for num_partitions, max_bytes in [(1, 1000), (5, 1000), (5, 75)]:
        train_classifier(
            docs.repartition(num_partitions), labels, max_rows=20, max_bytes=max_bytes
        )
    assert len(samples[0]) == 20 and samples[1:] == [samples[0], samples[0][:7]]


def test_memory_is_released_after_training(spark, monkeypatch):
    def get_rss_mb() -> int:
        return (
            int(Path("/proc/self/status").read_text().split("RssAnon:")[1].split()[0])
            >> 10
        )

    # Allocate 256 MB in small arrays and retain every 64th one to fragment the heap.
    monkeypatch.setattr(
        text_cnn,
        "train",
        lambda texts, labels: [np.ones(8192) for _ in range(4096)][::-64],
    )
    docs = documents(spark, [(1, "quux")])
    labels = documents(spark, [(1, 1)], LABELS_SCHEMA)
    baseline_mb = get_rss_mb()
    retained_arrays = train_classifier(docs, labels)
    assert len(retained_arrays) == 64 and get_rss_mb() - baseline_mb < 64


def test_empty_labels_reject_nothing_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, [(*row, "en") for row in EDGE_CASE_ROWS], CORPUS_SCHEMA)
    labels = create_df(spark, LABELS_SCHEMA, [])
    assert_rows_equal(
        classify_toxicity(docs, labels).select("rejected"),
        [(False,)] * len(EDGE_CASE_ROWS),
    )
    assert classify_toxicity(docs.limit(0), labels).isEmpty()
