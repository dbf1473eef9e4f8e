import random

from grainsight.llm.decontamination import find_contamination, remove_contaminated
from tests.llm.corpus import EDGE_CASE_ROWS, documents, plain_words, prose, runs, text
from tests.support import assert_rows_equal, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, plain_words(body)) for item_id, body in items):
        for ngram in runs(words, min(13, len(words))) if words else []:
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    result = []
    for doc_id, words in ((doc_id, plain_words(body)) for doc_id, body in rows):
        hit_positions, matched_ids = set(), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(runs(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return result


def run_find_contamination(spark, rows, items, *columns, **options):
    return find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA), **options
    ).select(*columns)


def assert_matches_brute_force(spark, rows, items):
    result = run_find_contamination(
        spark, rows, items, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert_rows_equal(result, brute_force_contamination(rows, items))


def test_matches_brute_force_on_passages_short_items_and_edge_cases(spark):
    item = prose(1, 30)
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (10, " ".join(item[5:20])),
        (2, "One, two: THREE"),
    ]
    items += [
        (3, "solo"),
        (None, "no id here at all now"),
        (4, None),
        (5, "?"),
        (6, "la " * 20),
    ]
    texts = [
        "-".join(item).upper(),
        ", ".join(item[:13]),
        " ".join(item[:12]),
        " ".join(item[:7] + ["gap"] + item[7:14]),
        " ".join(item[2:18] + prose(2, 40) + item[10:]),
        " ".join(item[:13] + prose(3, 247)),
        " ".join(item[:13] + prose(3, 248)),
        " ".join(prose(4, 200_000) + item[17:]),
        "one two three one two three two solo",
        "No id here at all now.",
        "la " * 5000,
    ]
    assert_matches_brute_force(
        spark,
        [*enumerate(texts), (1, texts[1]), (None, "solo"), *EDGE_CASE_ROWS],
        items,
    )


def test_matches_brute_force_on_two_word_vocabulary_with_many_near_matches(
    spark, no_broadcast
):
    rng = random.Random(3)
    items, rows = (
        [
            (i, " ".join(rng.choices("ab", k=rng.randint(9, max_words))))
            for i in range(40)
        ]
        for max_words in (25, 200)
    )
    assert_matches_brute_force(spark, rows, items)


def test_spans_are_merged_and_lower_containment_tolerates_an_edit(spark):
    item = prose(1, 13)
    rows = [
        (1, " ".join(["x", *item, *item, "y", *item])),
        (2, " ".join(["x", "edited", *item[1:]])),
    ]
    items = [(1, " ".join(item))]
    assert_rows_equal(
        run_find_contamination(spark, rows, items, "doc_id", "n_hit"), [(1, 39), (2, 0)]
    )
    fuzzy_spans = dict(
        collect_rows(
            run_find_contamination(
                spark, rows, items, "doc_id", "spans", containment=0.8
            )
        )
    )
    assert fuzzy_spans == {1: [(1, 27), (28, 41)], 2: [(1, 14)]}


def test_removes_only_contaminated_rows_and_handles_empty_inputs(spark):
    docs = documents(
        spark,
        [
            (1, text(1, 20)),
            (None, text(1, 20)),
            (2, f"{text(1, 13)} {text(2, 300)}"),
            *EDGE_CASE_ROWS,
        ],
    )
    items = documents(spark, [(1, text(1, 20))], ITEMS_SCHEMA)
    assert_rows_equal(
        remove_contaminated(docs, items),
        [row for row in collect_rows(docs) if row[1] != text(1, 20)],
    )
    assert_rows_equal(remove_contaminated(docs, items.limit(0)), docs)
    assert remove_contaminated(documents(spark, []), items).isEmpty()
