import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, from_json, lit, map_from_arrays

from eventlens.llm.mixing import (
    UNKNOWN_DOMAIN,
    predict_domain_posteriors,
    sample_mixture,
    fit_sampling_rates,
    train_domain_classifier,
)
from eventlens.llm.queries import mixture_rates
from eventlens.llm.tables import CORPUS_TABLES, read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    collect_id_text_pairs,
    make_edge_case_documents,
    make_df,
    words,
)

LABELLED_SCHEMA = "text STRING, domain STRING"
DOMAINS = ["books", "code", "web"]


def make_memberships(spark, token_counts: np.ndarray, posteriors: np.ndarray):
    rows = [
        (doc_id, 1, int(n), probs.tolist())
        for doc_id, (n, probs) in enumerate(zip(token_counts, posteriors))
    ]
    df = make_df(
        spark,
        rows,
        "doc BIGINT, n_rows BIGINT, n_tokens BIGINT, posteriors ARRAY<DOUBLE>",
    )
    return df.withColumn("posteriors", map_from_arrays(lit(DOMAINS), "posteriors"))


def collect_rates(rates_df) -> np.ndarray:
    return np.array(
        [rate for _, rate in sorted(rates_df.select("doc", "rate").collect())]
    )


def test_expected_token_counts_meet_targets_with_soft_memberships(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([0.1, 0.1, 0.4], 400)
    weights = dict(zip(DOMAINS, (5, 3.5, 1.5)))
    rates = collect_rates(
        fit_sampling_rates(
            make_memberships(spark, token_counts, posteriors),
            weights,
            total_tokens=60_000,
        )
    )
    assert (rates * token_counts) @ posteriors == pytest.approx(
        [30_000, 21_000, 9_000], abs=150
    )
    assert rates.min() == 0


def test_infeasible_target_is_approximated_and_logged(spark, caplog):
    rates_df = fit_sampling_rates(
        make_memberships(spark, [10, 100, 90], np.eye(3)),
        {"books": 1, "code": 1, "law": 0.2},
        max_rate=2,
    )
    assert collect_rates(rates_df) == pytest.approx([2, 0.5, 1])
    assert "misses its targets" in caplog.text


def test_mixed_text_splits_posterior_and_sampling_follows_rates(spark):
    rng = random.Random(1)
    vocabulary = {domain: words(domain, 30) for domain in ("code", "web")}

    def make_text(domain: str) -> str:
        return " ".join(rng.choices(vocabulary[domain], k=20))

    classifier = train_domain_classifier(
        make_df(
            spark,
            [(make_text(domain), domain) for domain in [*vocabulary] * 99],
            LABELLED_SCHEMA,
        )
    )
    mixed_text = " ".join(vocabulary["code"] + vocabulary["web"])
    docs = make_documents(
        spark,
        [mixed_text, *(make_text("code" if n < 200 else "web") for n in range(999))],
    )
    rates_df = fit_sampling_rates(
        predict_domain_posteriors(docs, classifier), {"code": 1, "web": 1}
    )
    assert rates_df.where("doc.doc_id = 0").first().posteriors == pytest.approx(
        {"code": 0.5, "web": 0.5}, abs=0.1
    )
    sample_counts = Counter(
        row.doc_id <= 200 for row in sample_mixture(docs, rates_df).collect()
    )
    assert sample_counts == pytest.approx({True: 500, False: 500}, rel=0.1)


def test_classifies_and_rebalances_sample_documents_by_language(spark, tables):
    rates_df = mixture_rates(spark, tables).join(
        read_corpus_table(spark, tables, "documents"), "doc_id"
    )
    unlabelled_df = rates_df.join(
        read_corpus_table(spark, tables, "labels"), "doc_id", "left_anti"
    )
    true_lang_posterior = from_json("posteriors", "MAP<STRING, DOUBLE>")[col("lang")]
    assert (
        unlabelled_df.agg(avg((true_lang_posterior > 0.5).cast("int"))).first()[0]
        > 0.95
    )
    lang_stats_df = (
        rates_df.groupBy("lang")
        .agg(F.sum("n_tokens").alias("size"), avg("rate").alias("rate"))
        .orderBy("size")
    )
    smallest, *_, largest = lang_stats_df.collect()
    assert smallest.rate > 1 > largest.rate


def test_targets_use_all_good_labels_and_include_rarest_language(spark, tmp_path):
    doc_counts = {"en": 40_000, "de": 10_000, "fi": 1}
    texts = {lang: " ".join(words(lang, 5) * 10) for lang in doc_counts}
    rows = [
        (doc_id, texts[lang], lang, "web", 0)
        for doc_id, lang in enumerate(Counter(doc_counts).elements())
    ]
    make_df(spark, rows, CORPUS_TABLES["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(
        spark, [(row[0], 1, 0) for row in rows], CORPUS_TABLES["labels"]
    ).write.parquet(f"{tmp_path}/labels.parquet")
    posteriors = from_json("posteriors", "MAP<STRING, DOUBLE>")
    proportions_df = mixture_rates(spark, str(tmp_path)).agg(
        *(avg(col("rate") * posteriors[lang]) for lang in doc_counts)
    )
    assert tuple(proportions_df.first()) == pytest.approx(
        (200 / 301, 100 / 301, 1 / 301), abs=3e-4
    )


def test_small_training_sample_preserves_rare_domain_prior_and_vocabulary(spark):
    rows = [(f"the web page {i}", "web") for i in range(999)] + [("statute", "law")]
    classifier = train_domain_classifier(
        make_df(spark, rows, LABELLED_SCHEMA), max_examples=10, max_words=3
    )
    assert classifier.priors == {"law": 0.001, "web": 0.999}
    assert "statute" in {row.word for row in classifier.evidence.collect()}


def test_handles_edge_case_rows_without_labels(spark):
    docs = make_edge_case_documents(spark)
    classifier = train_domain_classifier(
        make_df(spark, [("text", None)], LABELLED_SCHEMA)
    )
    sampled_docs = sample_mixture(
        docs,
        fit_sampling_rates(
            predict_domain_posteriors(docs, classifier), {UNKNOWN_DOMAIN: 1}
        ),
    )
    assert sampled_docs.columns == [*docs.columns, "rate", "copy"]
    assert_same_rows(
        collect_id_text_pairs(sampled_docs),
        [(doc_id, text) for doc_id, text in EDGE_CASE_ROWS if text and text.strip()],
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = predict_domain_posteriors(
        make_documents(spark, []),
        train_domain_classifier(make_df(spark, [(None, "web")], LABELLED_SCHEMA)),
    )
    assert fit_sampling_rates(empty_df, {"web": 1}).collect() == []
    with pytest.raises(ValueError, match="negative"):
        fit_sampling_rates(empty_df, {"web": -1})
