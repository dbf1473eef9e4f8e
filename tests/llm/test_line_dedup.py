import random
from collections import defaultdict

import pytest

from grainsight.llm.line_dedup import dedup_lines, remove_repeated_lines
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    text,
)
from tests.support import assert_rows_equal


def brute_force_line_dedup(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, body in rows:
        for line in (body or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 10
            or len(doc_ids) < min_documents
            or doc_id == min(doc_ids - {None})
        )

    result = []
    for doc_id, body in rows:
        lines = (body or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def test_duplicate_line_is_kept_only_in_document_with_lowest_id(spark):
    rows = [
        (2, "own line of two\n\tSHARED line\r\n123456789\nÉ is not lowered\n"),
        (1, "shared line\nshared line\n123456789\né is not lowered"),
        (3, "shared line"),
        (None, "shared line\nrest"),
    ]
    expected = [
        (1, rows[1][1], 4, 0),
        (2, "own line of two\n123456789\nÉ is not lowered\n", 5, 1),
        (3, "", 1, 1),
        (None, "rest", 2, 1),
    ]
    assert_rows_equal(dedup_lines(documents(spark, rows)), expected)


@pytest.mark.parametrize("min_documents", [2, 5])
def test_dedup_lines_matches_brute_force(spark, min_documents):
    rng = random.Random(2)
    lines = ["", "short", "é" * 9, "é" * 10, *(text(seed, 3) for seed in range(150))]
    rows = [
        (i, "\n".join(["hot line everywhere", *rng.choices(lines, k=6)]))
        for i in range(100)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[50],
        (1000, "\n".join(rng.choices(lines, k=200_000))),
    ]
    assert_rows_equal(
        dedup_lines(documents(spark, rows), min_documents=min_documents),
        brute_force_line_dedup(rows, min_documents),
    )


def test_remove_repeated_lines_updates_only_text_and_drops_only_emptied_rows(spark):
    texts = ["a shared line", "a shared line\nmore", None, "a shared line\n ", ""]
    docs = documents(spark, enumerate(texts, 1))
    expected = [(1, "a shared line"), (2, "more"), (3, None), (5, "")]
    assert remove_repeated_lines(docs).dtypes == docs.dtypes
    assert_rows_equal(
        remove_repeated_lines(docs),
        [(*row, *COLLIDING_COLUMN_NAMES) for row in expected],
    )
    assert dedup_lines(documents(spark, [])).isEmpty()
