import random
import re

import pytest

from grainsight.llm.license_templates import NOTICE_TEMPLATES, Template
from grainsight.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, plain_words, runs, text
from tests.support import assert_rows_equal, collect_rows


def brute_force_license_matches(
    words: list[str], templates: list[Template], threshold: float
) -> list[tuple]:
    """Return the matches found by comparing every block with every template, without prefiltering."""
    stride = 2 * max(len(plain_words(template.text)) for template in templates)
    bigrams, matches = runs(words, 2), set()
    for label, template_text, is_phrase in templates:
        template_words = plain_words(template_text)
        if is_phrase:
            starts = (
                i
                for i, ngram in enumerate(runs(words, len(template_words)))
                if list(ngram) == template_words
            )
            matches |= {
                (start, start + len(template_words) - 1, label, 1.0, True)
                for start in starts
            }
            continue
        template_bigrams = set(runs(template_words, 2))
        for start in range(0, len(bigrams), stride):
            positions = [
                i
                for i in range(start, min(start + 2 * stride, len(bigrams)))
                if bigrams[i] in template_bigrams
            ]
            containment = len({bigrams[i] for i in positions}) / len(template_bigrams)
            if containment >= threshold:
                matches.add(
                    (positions[0], positions[-1] + 1, label, containment, False)
                )
    return sorted(matches)


def scanned(spark, rows, *templates, **options) -> list[tuple]:
    result = scan_licenses(documents(spark, rows), *templates, **options)
    return [
        (doc_id, n_words, [tuple(match) for match in matches])
        for doc_id, n_words, matches in collect_rows(result)
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_prefiltered_scan_matches_brute_force(spark, threshold):
    rng = random.Random(4)

    def make_random_text(n_words: int) -> str:
        return " ".join(rng.choices("abcdefg", [9, 6, 4, 2, 1, 1, 1], k=n_words))

    templates = [
        Template(f"t{i}", make_random_text(rng.randint(2, 12)), phrase=i % 3 == 0)
        for i in range(15)
    ]
    rows = [(i, make_random_text(rng.randint(0, 300))) for i in range(60)]
    rows += [*EDGE_CASE_ROWS, rows[1], (None, rows[2][1])]
    expected = [
        (
            i,
            len(plain_words(t)),
            brute_force_license_matches(plain_words(t), templates, threshold),
        )
        for i, t in rows
    ]
    assert {match[4] for *_, matches in expected for match in matches} == {True, False}
    assert_rows_equal(scanned(spark, rows, templates, threshold=threshold), expected)


def test_detects_notices_regardless_of_formatting(spark):
    commented_notice = re.sub(
        r"(\S+ \S+ \S+) ",
        "\\1\n * ",
        NOTICE_TEMPLATES[0].text.replace("any person", "anyone"),
    )
    rows = [
        (1, f"{text(1, 200_000)} {commented_notice}"),
        (2, "Licensed UNDER the\nMIT license, or under CC BY-NC 4.0."),
        (3, "This work is licensed under the GNU General Public License, version 3."),
        (4, "the license under MIT; Mozilla Public License version 2; by cc nc"),
    ]
    labels = {
        doc_id: {match[2] for match in matches}
        for doc_id, _, matches in scanned(spark, rows)
    }
    assert labels == {1: {"mit"}, 2: {"mit", "cc-by-nc"}, 3: {"gpl-3"}, 4: set()}


def test_handles_empty_input_and_rejects_single_word_templates(spark):
    assert scanned(spark, []) == []
    with pytest.raises(ValueError, match="at least 2 words"):
        scanned(spark, [], [Template("short", "Unlicense")])
