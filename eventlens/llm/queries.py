"""Corpus queries with production settings, run against a Spark session and a directory of corpus tables."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    xxhash64,
)

from eventlens.llm import mixing
from eventlens.llm.decontamination import find_contamination
from eventlens.llm.html_extraction import extract_main_text, train_extractor
from eventlens.llm.line_dedup import dedup_lines
from eventlens.llm.lm_scoring import score_documents
from eventlens.llm.minhash import SimilarityConfig
from eventlens.llm.near_dedup import find_near_duplicate_groups
from eventlens.llm.secret_scan import BASE_RULES, find_secrets
from eventlens.llm.tables import read_corpus_table
from eventlens.llm.toxicity import score_toxicity, train_toxicity
from eventlens.session import materialize

MAX_LABELLED_EXAMPLES = 5_000


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page using a model trained on the pages' own HTML landmarks."""
    pages = read_corpus_table(spark, tables_dir, "pages")
    return extract_main_text(pages, train_extractor(pages))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove runs of lines that duplicate an earlier occurrence, unless they are both short and rare."""
    return dedup_lines(read_corpus_table(spark, tables_dir, "documents"))


def mixture_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of sampled copies in the balanced mixture."""
    rates = mixing.with_sample_counts(
        fit_balanced_rates(
            spark, read_corpus_table(spark, tables_dir, "documents"), tables_dir
        )
    )
    posteriors = to_json("posteriors").alias("posteriors")
    return rates.select("doc.doc_id", "n_tokens", posteriors, "rate", "n_copies")


def fit_balanced_rates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Fit sampling rates that preserve corpus size and weight each domain by the square root of its labelled share.

    Domains are the languages of the documents labelled as high quality. Shares are computed over all of those
    documents; only the classifier's training text is sampled. Each document's domain is predicted because its own
    tags are not trusted.
    """
    high_quality_ids = (
        read_corpus_table(spark, tables_dir, "labels")
        .where("quality = 1")
        .select("doc_id")
    )
    texts = read_corpus_table(spark, tables_dir, "documents").select(
        "doc_id", "text", col("lang").alias("domain")
    )
    labelled = materialize(
        texts.drop("text").join(high_quality_ids, "doc_id", "left_semi")
    )
    domain_counts = mixing.count_rows_by_domain(labelled)
    samples = [
        labelled.where(col("domain") == domain).orderBy(xxhash64("doc_id")).limit(quota)
        for domain, quota in mixing.allocate_example_quotas(
            domain_counts, MAX_LABELLED_EXAMPLES
        ).items()
    ]
    examples = texts.join(
        broadcast(reduce(DataFrame.unionByName, samples)),
        ["doc_id", "domain"],
        "left_semi",
    )
    classifier = mixing.train_domain_classifier(
        materialize(examples), MAX_LABELLED_EXAMPLES, sizes=domain_counts
    )
    weights = {
        domain: math.sqrt(count / sum(domain_counts.values()))
        for domain, count in domain_counts.items()
    }
    return mixing.fit_sampling_rates(
        mixing.predict_domain_posteriors(docs, classifier), weights
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, percent=85)
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and hash the ids of the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, tables_dir, name)
        for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out 20% of labels for evaluation."""
    docs, labels = (
        read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(
        docs, train_toxicity(docs, labels.where(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans(col("offending"), "start", "end").alias("offending"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secret spans, plus per-kind counts and a digest of the ``BASE_RULES`` matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(read_corpus_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            _format_spans(filter_by_kind(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with a Stupid Backoff trigram model built from the whole corpus."""
    return score_documents(read_corpus_table(spark, tables_dir, "documents"), order=3)


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
