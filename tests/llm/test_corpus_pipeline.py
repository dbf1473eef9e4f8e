"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage. The "toxic" word is a placeholder."""

from collections import Counter

import pytest

import corpus_pipeline
from grainsight.sources.tables import store_table, table_path
from tests.builders import create_df
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    prose,
    spaced_words,
    text,
)
from tests.support import read_parquet_rows

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "a footer that many pages share"
CLEAN, TOXIC = range(150), range(200, 250)
NEAR_COPY = 300
EXACT_COPY = 301
CONTAMINATED = 302
LONG = 303


def write_inputs(
    spark,
    input_dir: str,
    rows: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    store_table(
        documents(spark, rows, CORPUS_SCHEMA), table_path(input_dir, "documents")
    )
    store_table(
        create_df(spark, "doc_id bigint, toxic int", labels),
        table_path(input_dir, "labels"),
    )
    store_table(
        create_df(spark, "item_id bigint, text string", benchmark_items),
        table_path(input_dir, "benchmark"),
    )
    return input_dir


@pytest.fixture
def stage_dir(out, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "folder_or_new", lambda *_: out)
    return out


def test_each_stage_drops_only_expected_documents(spark, tmp_path, stage_dir):
    texts = {i: f"{text(i, 60)}\n{FOOTER}" for i in CLEAN} | {
        i: f"{text(i, 30)} quux\n{FOOTER}" for i in TOXIC
    }
    texts[NEAR_COPY] = " ".join(["edited", *prose(1, 60)[1:]])
    texts[EXACT_COPY] = texts[2]
    texts[CONTAMINATED] = f"{text(CONTAMINATED, 100)} {text(999, 15)}"
    texts[LONG] = f"{text(LONG, 100_000)} {text(999, 15)}"
    rows = [
        (i, body, "en", "long" if i == LONG else "ab"[i % 2], len(body))
        for i, body in texts.items()
    ]
    rows += [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    labels = [(i, int(i in TOXIC)) for i in [*CLEAN, *TOXIC] if i % 4]
    mixed_rows = corpus_pipeline.run(
        spark, write_inputs(spark, str(tmp_path), rows, labels, [(1, text(999, 40))])
    ).collect()

    stage_outputs = {
        name: read_parquet_rows(table_path(stage_dir, name))
        for name, _ in corpus_pipeline.STAGES
    }
    expected_ids = Counter(row[0] for row in rows)
    for name, dropped_ids in zip(
        stage_outputs, [TOXIC, [EXACT_COPY], [NEAR_COPY, 905], [CONTAMINATED]]
    ):
        expected_ids -= Counter(dropped_ids)
        assert Counter(row["doc_id"] for row in stage_outputs[name]) == expected_ids
        assert list(stage_outputs[name][0]) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *COLLIDING_COLUMN_NAMES,
        ]

    clean_rows = stage_outputs["decontamination"]
    assert [row["doc_id"] for row in clean_rows if FOOTER in (row["text"] or "")] == [0]
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in clean_rows
    )

    # The long document dominates the corpus, so the other sources are upsampled to the repetition cap.
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert copy_counts[LONG] == 1 and all(copy_counts[i] == 3 for i in CLEAN)
    assert all(spaced_words(row.text) for row in mixed_rows)


def test_empty_inputs_produce_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_inputs(spark, str(tmp_path), [], [], [])
    ).isEmpty()
