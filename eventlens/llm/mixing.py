"""Resample a corpus to target domain weights using probabilistic domain assignments. Runs entirely in the JVM.

    classifier = train_domain_classifier(labelled)
    rates = fit_sampling_rates(predict_domain_posteriors(docs, classifier), {"web": 0.5, "books": 0.3, "code": 0.2})
    mixture = sample_mixture(docs, rates)

A document with ``t`` tokens, domain posterior ``p`` and sampling rate ``r`` contributes an expected ``r * t * p``
tokens to that domain. Tokens are split on whitespace.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    posexplode,
    sequence,
    shiftrightunsigned,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from eventlens.llm.fitting import bounded_sample
from eventlens.llm.frames import (
    join_documents,
    select_keyed_texts,
    let,
    text_or_empty,
    unpack_documents,
)
from eventlens.session import cached, materialize

MAX_DOMAINS = 64
UNKNOWN_DOMAIN = "unknown"
_STEPS_PER_CHECKPOINT = 10

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes model. ``evidence`` has each ``word`` and its log-likelihood per domain in ``priors``."""

    priors: Mapping[str, float]
    evidence: DataFrame


def count_rows_by_domain(labelled: DataFrame) -> dict[str, int]:
    """Count rows per ``domain``, falling back to ``UNKNOWN_DOMAIN`` if no row has one."""
    labels = labelled.select(col("domain").cast("string")).where("domain IS NOT NULL")
    sizes = dict(
        labels.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
    )
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(f"The labels name more than {MAX_DOMAINS} domains")
    return sizes or {UNKNOWN_DOMAIN: 1}


def allocate_example_quotas(
    sizes: Mapping[str, int], max_examples: int
) -> dict[str, int]:
    """Split ``max_examples`` evenly across domains, reallocating unused quota from small domains to larger ones."""
    quotas = {}
    for domain in sorted(sizes, key=sizes.get):
        quotas[domain] = min(
            sizes[domain],
            (max_examples - sum(quotas.values())) // (len(sizes) - len(quotas)),
        )
    return quotas


def train_domain_classifier(
    labelled: DataFrame,
    max_examples: int = 5_000,
    max_bytes: int = 32 * 2**20,
    max_words: int = 20_000,
    sizes: Mapping[str, int] | None = None,
) -> DomainClassifier:
    """Fit a classifier to a labelled table (``text``, ``domain``).

    Priors are each domain's fraction of all rows, or of ``sizes`` if the table was sampled from a larger one. Word
    likelihoods are estimated from per-domain samples totalling at most ``max_examples`` distinct rows and ``max_bytes``
    of text. The vocabulary is the ``max_words`` most frequent words, with all domains weighted equally.

    Rows with a null domain are ignored; if none remain, every document is assigned to ``UNKNOWN_DOMAIN``.
    """
    valid_docs = labelled.select(
        text_or_empty().alias("text"), col("domain").cast("string")
    ).where("domain IS NOT NULL")
    sizes = sizes or count_rows_by_domain(valid_docs)
    samples = [
        bounded_sample(
            valid_docs.where(col("domain") == domain),
            "text",
            quota,
            max_bytes // len(sizes),
        )
        for domain, quota in allocate_example_quotas(sizes, max_examples).items()
    ]
    with cached(reduce(DataFrame.unionByName, samples)) as examples:
        domain_cols = {domain: f"in_{index}" for index, domain in enumerate(sizes)}
        words = examples.select("domain", explode(_tokenize()).alias("word")).where(
            "word <> ''"
        )
        counts = words.groupBy("word").agg(
            *(count_if(col("domain") == d).alias(c) for d, c in domain_cols.items())
        )
        n_words = dict(words.groupBy("domain").count().collect())
        frequency = sum(
            col(name) / n_words.get(domain, 1) for domain, name in domain_cols.items()
        )
        counts = materialize(counts.orderBy(frequency.desc(), "word").limit(max_words))
    totals = counts.agg(
        *(F.sum(col(name) + 1).alias(name) for name in domain_cols.values())
    ).first()
    log_likelihoods = counts.withColumns(
        {name: log((col(name) + 1) / totals[name]) for name in domain_cols.values()}
    )
    return DomainClassifier(
        {domain: size / sum(sizes.values()) for domain, size in sizes.items()},
        log_likelihoods,
    )


def predict_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return one row per distinct ``doc`` with its row count ``n_rows``, ``n_tokens`` and a ``posteriors`` map.

    Words are not independent, so naive Bayes is overconfident on long texts. To compensate, the log-likelihood is
    divided by the square root of the token count. Null texts and texts with no in-vocabulary words get the priors.
    """
    words = (
        select_keyed_texts(docs)
        .select("doc.*", "text")
        .select("doc_id", "text_hash", posexplode(_tokenize()))
    )
    # The vocabulary size is bounded, so it is safe to broadcast.
    scored_words = words.withColumnRenamed("col", "word").join(
        broadcast(classifier.evidence), "word", "left"
    )
    domain_cols = classifier.evidence.columns[1:]
    doc_totals = scored_words.groupBy("doc_id", "text_hash").agg(
        count_if(col("pos") == 0).alias("n_rows"),
        count_if(col("word") != "").alias("all_tokens"),
        *(F.sum(coalesce(name, lit(0.0))).alias(name) for name in domain_cols),
    )
    n_tokens = expr("all_tokens DIV n_rows")
    damping = col("n_rows") * sqrt(greatest(n_tokens, lit(1)))
    logits = [
        col(name) / damping + math.log(prior)
        for name, prior in zip(domain_cols, classifier.priors.values())
    ]
    posteriors = map_from_arrays(
        lit(list(classifier.priors)), let(array(*logits), _softmax)
    )
    doc_key = struct("doc_id", "text_hash").alias("doc")
    return doc_totals.select(
        doc_key, "n_rows", n_tokens.alias("n_tokens"), posteriors.alias("posteriors")
    )


def fit_sampling_rates(
    doc_posteriors: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Add a sampling ``rate`` (expected copies, from 0 to ``max_rate``) to the output of ``predict_domain_posteriors``.

    Domain targets split ``total_tokens`` (default: the corpus token count) in proportion to ``weights``. Unlisted
    domains are unconstrained. Rates start at 1 and minimise the squared errors in expected tokens, each divided by the
    domain's available tokens. With this scaling, projected gradient descent with step size 1 always reduces the loss.

    Each step runs one aggregation and collects one value per domain. Iteration stops once no domain changes by more
    than ``tolerance`` times the total; unreachable targets are logged. Texts without tokens get rate 0.
    """
    if min(weights.values(), default=0) < 0 or sum(weights.values()) <= 0:
        raise ValueError("The weights must not be negative, and one must be positive")
    posteriors = {
        domain: coalesce(try_element_at("posteriors", lit(domain)), lit(0.0))
        for domain in weights
    }

    def compute_expected_tokens(df: DataFrame) -> dict[str, float]:
        sums = df.agg(
            *(
                F.sum(expr("rate * n_rows * n_tokens") * posterior)
                for posterior in posteriors.values()
            )
        ).first()
        return {domain: tokens or 0.0 for domain, tokens in zip(posteriors, sums)}

    rate_cap = when(col("n_tokens") > 0, float(max_rate)).otherwise(0.0)
    rates = materialize(doc_posteriors.withColumn("rate", least(lit(1.0), rate_cap)))
    expected = available = compute_expected_tokens(rates)
    total = sum(available.values()) if total_tokens is None else total_tokens
    targets = {
        domain: total * weight / sum(weights.values())
        for domain, weight in weights.items()
    }
    for step in range(1, max_steps + 1):
        update = sum(
            posteriors[d] * ((targets[d] - expected[d]) / available[d])
            for d in weights
            if available[d] > 0
        )
        rates = rates.withColumn(
            "rate", least(greatest(col("rate") + update, lit(0.0)), rate_cap)
        )
        rates = rates if step % _STEPS_PER_CHECKPOINT else materialize(rates)
        previous, expected = expected, compute_expected_tokens(rates)
        if all(
            abs(expected[domain] - previous[domain]) <= tolerance * total
            for domain in weights
        ):
            break
    if any(
        abs(expected[domain] - targets[domain]) > 0.01 * total for domain in weights
    ):
        _log.warning(
            "The mixture misses its targets %s: it is expected to hold %s",
            targets,
            expected,
        )
    return rates


def with_sample_counts(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``n_copies`` by unbiased stochastic rounding of the rate, using the document hash as the random source."""
    uniform = shiftrightunsigned(xxhash64("doc", lit(seed)), 11) / 2.0**53
    return rates.withColumn("n_copies", floor(col("rate") + uniform))


def sample_mixture(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row once per sampled copy, with its ``rate`` and a 1-based ``copy`` number.

    These two columns overwrite any with the same names. Rows with the same id and text get the same number of copies,
    and ids may be null. Sampling is independent of row order and partitioning.
    """
    sampled = (
        with_sample_counts(rates, seed)
        .where("n_copies > 0")
        .select("doc", "rate", "n_copies")
    )
    copies = join_documents(docs, sampled, "inner").withColumn(
        "copy", explode(sequence(lit(1), col("n_copies")))
    )
    return unpack_documents(copies, rate=col("rate"), copy=col("copy"))


def _tokenize() -> Column:
    """Split ``text`` on whitespace.

    The array is never empty: an empty text, or leading or trailing whitespace, yields an empty token.
    """
    return split("text", r"\s+")


def _softmax(logits: Column) -> Column:
    def normalise(exp_logits: Column) -> Column:
        return transform(
            exp_logits,
            lambda value: value
            / aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x),
        )

    return let(
        transform(logits, lambda logit: exp(logit - array_max(logits))), normalise
    )
