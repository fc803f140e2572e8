import math
import random
import string
from collections import Counter

import pytest

from eventlens.llm.lm_scoring import score_documents
from eventlens.llm.queries import language_model_scores
from eventlens.llm.tables import read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    collect_id_text_pairs,
    make_edge_case_documents,
)
from tests.usage import measure_leftover_shuffle_bytes


def reference_scores(rows: list[tuple], order: int) -> list[tuple]:
    """Compute Stupid Backoff scores from in-memory n-gram counts, excluding the occurrence being scored."""
    tokenized_docs = [tuple((text or "").encode().lower().split()) for _, text in rows]
    counts = Counter(
        words[end - size : end]
        for words in tokenized_docs
        for end in range(1, len(words) + 1)
        for size in range(min(order, end) + 1)
    )
    scores = []
    for (doc_id, _), words in zip(rows, tokenized_docs):
        log10_score, n_backoffs = 0.0, 0
        for end in range(1, len(words) + 1):
            ngram = words[max(end - order, 0) : end]
            while ngram and counts[ngram] == 1:
                ngram, n_backoffs = ngram[1:], n_backoffs + 1
            log10_score += math.log10(
                (counts[ngram] - 1 if ngram else 1) / (counts[ngram[:-1]] - 1)
            )
        log10_score += n_backoffs * math.log10(0.4)
        scores.append(
            (
                doc_id,
                len(words),
                n_backoffs,
                log10_score,
                10 ** (-log10_score / len(words)) if words else None,
            )
        )
    return scores


def test_scores_match_reference_on_sample_data(spark, tables):
    rows = collect_id_text_pairs(read_corpus_table(spark, tables, "documents"))
    assert_same_rows(
        language_model_scores(spark, tables).collect(), reference_scores(rows, 3)
    )


def test_score_against_reference_corpus_matches_hand_calculation(spark):
    reference_docs = make_documents(spark, ["the cat sat", "the cat ran", "a dog sat"])
    (result,) = score_documents(
        make_documents(spark, ["The cat sat the zebra"]), reference_docs
    ).collect()
    word_scores = [2 / 9, 2 / 2, 1 / 2, 0.4**2 * 2 / 9, 0.4**3 / 9]
    assert (result.n_words, result.n_backoffs) == (5, 5)
    assert result.log10_score == pytest.approx(math.log10(math.prod(word_scores)))


def test_partial_hash_collision_does_not_merge_word_counts(spark):
    # The first two words are constructed so that their hashes share the lowest 43 bits.
    rows = [(0, "w3746870"), (1, "w5022306"), (2, "other words")]
    assert_same_rows(
        score_documents(make_documents(spark, rows)).collect(),
        reference_scores(rows, 3),
    )


@pytest.mark.parametrize("order", [1, 5])
def test_handles_edge_case_rows_across_segments(spark, order):
    scores_df = score_documents(
        make_edge_case_documents(spark), order=order, segment_bytes=20_000
    )
    assert_same_rows(scores_df.collect(), reference_scores(EDGE_CASE_ROWS, order))


def test_ngram_shuffle_disk_usage_is_bounded(spark):
    rng = random.Random(1)
    vocabulary = [a + b for a in string.ascii_lowercase for b in string.ascii_lowercase]
    docs = make_documents(
        spark, [" ".join(rng.choices(vocabulary, k=2_000)) for _ in range(100)]
    )
    # Nearly all 3- to 5-grams are distinct, and a packed key takes at least six bytes.
    key_bytes = 6 * 3 * 2_000 * 100
    assert (
        measure_leftover_shuffle_bytes(
            spark, lambda: score_documents(docs, order=5).collect()
        )
        < 1.25 * key_bytes
    )


def test_handles_empty_input(spark):
    assert score_documents(make_documents(spark, [])).collect() == []
    (result,) = score_documents(
        make_documents(spark, ["word"]), reference=make_documents(spark, [])
    ).collect()
    assert result.log10_score == pytest.approx(math.log10(0.4))


def test_plan_reuses_text_and_ngram_shuffles_without_broadcast(spark, tables):
    scores_df = language_model_scores(spark, tables)
    scores_df.collect()
    plan = (
        scores_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("ReusedExchange") == 2
    assert "Broadcast" not in plan
