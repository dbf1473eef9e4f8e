import math
import random
import re
from collections import Counter

import pytest

from grainsight.llm.language_model import count_ngrams, score_documents
from grainsight.sources.tables import read_table, write_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, plain_words, prose, runs
from tests.support import assert_rows_equal, get_physical_plan, get_sample_data_dir


def ngrams(words: list[str], order: int) -> Counter:
    return Counter(
        ngram for n in range(1, order + 1) for ngram in runs(words, n)
    ) + Counter({(): len(words)})


def brute_force_perplexity(
    doc_id: int | None, words: list[str], counts: Counter, order: int
) -> tuple:
    def backoff_score(ngram: tuple) -> float:
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * backoff_score(ngram[1:])
        )

    log10_score = math.fsum(
        math.log10(backoff_score(tuple(words[max(end - order, 0) : end])))
        for end in range(1, len(words) + 1)
    )
    n_unknown = sum(not counts[word,] for word in words)
    return (
        doc_id,
        len(words),
        n_unknown,
        log10_score,
        10 ** (-log10_score / len(words)) if words else None,
    )


def make_corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = prose(1, 400)
    weights = [1 / rank for rank in range(1, 401)]
    rows = [
        (i, " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 80))))
        for i in range(80)
    ]
    return [
        *rows,
        *EDGE_CASE_ROWS,
        (100, rows[0][1].upper()),
        (101, "la la land " * 70_000),
    ]


def test_score_matches_hand_computed_value(spark):
    docs = documents(spark, [(1, "a b c b z"), (2, "a b c"), (3, "a b d a")])
    row = score_documents(docs).filter("doc_id = 1").first()
    word_scores = [3 / 7, 2 / 3, 1 / 2, 0.4**2 * 2 / 7, 0.4**3 / 8]
    assert (row.n_words, row.n_unknown, row.log10_score) == (
        5,
        1,
        pytest.approx(math.log10(math.prod(word_scores))),
    )


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(3, 1 << 23), (3, 30_000), (1, 100_000), (5, 100_000)]
)
def test_leave_one_out_scores_match_brute_force(spark, order, block_bytes):
    distinct_docs = [
        (doc_id, plain_words(text)) for doc_id, text in set(make_corpus(1))
    ]
    corpus_counts = sum((ngrams(words, order) for _, words in distinct_docs), Counter())
    expected = [
        brute_force_perplexity(
            doc_id, words, corpus_counts - ngrams(words, order), order
        )
        for doc_id, words in distinct_docs
    ]
    assert_rows_equal(
        score_documents(
            documents(spark, make_corpus(1)), order=order, block_bytes=block_bytes
        ),
        expected,
    )


def test_saved_model_scores_unseen_documents(spark, out):
    model = count_ngrams(documents(spark, make_corpus(1)), order=2, block_bytes=50_000)
    model = model._replace(table=write_table(model.table, out))
    counts = sum(
        (ngrams(plain_words(text), 2) for _, text in set(make_corpus(1))), Counter()
    )
    rows = make_corpus(2)[:3]
    expected = [
        brute_force_perplexity(doc_id, plain_words(text), counts, 2)
        for doc_id, text in rows
    ]
    assert_rows_equal(score_documents(documents(spark, rows), model), expected)


def test_handles_empty_corpus_and_null_text(spark):
    assert score_documents(documents(spark, [])).isEmpty()
    assert_rows_equal(
        score_documents(documents(spark, [(1, None)])), [(1, 0, 0, 0.0, None)]
    )


def test_texts_and_ngrams_are_each_shuffled_once(spark):
    scores = score_documents(
        read_table(spark, get_sample_data_dir("sf0.001"), "documents")
    )
    scores.collect()
    final_plan = get_physical_plan(scores).partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"\bExchange\b", final_plan)) == 4
        and "ReusedExchange" in final_plan
    )
