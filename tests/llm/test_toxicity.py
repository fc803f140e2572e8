"""Tests for toxicity scoring. Made-up words stand in for toxic terms."""

import random

import numpy as np
import pytest

from eventlens.llm.queries import toxicity_scores
from eventlens.llm.tables import read_corpus_table
from eventlens.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    collect_id_text_pairs,
    make_edge_case_documents,
    make_df,
    with_clashing_columns,
    words,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
NON_TOXIC_WORDS = words("harmless", 200)


def make_non_toxic_sentences(rng: random.Random, n_sentences: int) -> list[str]:
    return [
        " ".join(rng.choices(NON_TOXIC_WORDS, k=8)) + "." for _ in range(n_sentences)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(300):
        sentences = make_non_toxic_sentences(rng, rng.randint(1, 12))
        toxic = int(doc_id % 4 == 0)
        sentences += [
            f"{rng.choice(NON_TOXIC_WORDS)} {rng.choice(['blorg', 'snarf'])}{words(doc_id, 1)[0]}!"
        ] * toxic
        texts.append(" ".join(rng.sample(sentences, len(sentences))))
        labels.append((doc_id, toxic))
    labels += [(None, 1), (1, None), (300, 1), (301, 1), (999, 1), labels[0]]
    docs = with_clashing_columns(make_documents(spark, [*texts, None, ""]))
    return train_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA))


def test_finds_toxic_sentence_using_only_document_labels(spark, model):
    filler = " ".join(make_non_toxic_sentences(random.Random(2), 3_000))
    text = f"Ünï 😀 {filler} You Blorgish thing!\n{filler}"
    toxic, clean = sorted(
        score_toxicity(make_documents(spark, [text, filler]), model).collect()
    )
    assert [text[span.start : span.end] for span in toxic.offending] == [
        "You Blorgish thing!"
    ]
    assert toxic.score > 0.5 > clean.score
    assert clean.offending == []


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = ["What a blor.", "Nothing here?", "A narf"]
    scored = sorted(
        score_toxicity(
            make_documents(spark, [" ".join(sentences), *sentences]), model
        ).collect()
    )
    doc_score, *sentence_scores = (row.score for row in scored)
    assert doc_score == pytest.approx(1 - np.prod(1 - np.array(sentence_scores)))


def test_held_out_recall_and_false_positive_rate(spark, tables):
    labeled_df = (
        toxicity_scores(spark, tables)
        .where("held_out")
        .join(read_corpus_table(spark, tables, "labels"), "doc_id")
    )
    positive_rates = dict(labeled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.75 and positive_rates[0] <= 0.03


def test_training_is_independent_of_row_order(spark, data_dir):
    docs, labels = (
        read_corpus_table(spark, data_dir / "sf0.001", name)
        for name in ("documents", "labels")
    )
    baseline_model = train_toxicity(docs, labels)
    repartitioned_model = train_toxicity(docs.repartition(3), labels.repartition(2))
    assert baseline_model.weights.tolist() == repartitioned_model.weights.tolist() != []


def test_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert [row.score for row in scores if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    non_toxic_df = drop_toxic(docs.where("doc_id IS NULL OR doc_id <> 10"), model)
    assert non_toxic_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_id_text_pairs(non_toxic_df),
        [row for row in EDGE_CASE_ROWS if row[0] != 10],
    )


def test_empty_tables(spark, model):
    docs = make_documents(spark, ["blorg"])
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    (scored,) = score_toxicity(
        docs, train_toxicity(docs, make_df(spark, [], LABELS_SCHEMA))
    ).collect()
    assert scored.score < 1e-4 and scored.offending == []
