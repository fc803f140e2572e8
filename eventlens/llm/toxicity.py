"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model predicts a probability ``p`` per sentence, and the document score is the noisy-OR ``1 - prod(1 - p)``.
Training uses only document-level labels. Maximising their likelihood assigns high probabilities to sentences with
features common among toxic documents, which lets the model identify the offending sentences at inference time.

Features are a sentence's words and their stems, so the model generalises to suffixes not seen in training. Weights
are sparse and non-negative, so benign words neither raise nor lower the score.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    log,
    try_divide,
    xxhash64,
)

from eventlens.llm import arrays
from eventlens.llm.fitting import bounded_sample, minimize, sigmoid
from eventlens.llm.frames import text_or_empty
from eventlens.session import cached

_MAX_SUFFIX_LENGTH = 5
_MIN_STEM_LENGTH = 3

# Log-odds of a sentence with no matching features. A document with 10,000 such sentences scores 0.06.
_BIAS = -12.0
# Assumed probability that a training document is labelled toxic although none of its sentences is.
_LABEL_NOISE = 1e-3
# Fraction of a toxic document's sentences masked at each training step. One toxic sentence is enough to explain
# the label, so without dropout the model would never learn from the others.
_DROPOUT = 0.3

_PREDICTION_SCHEMA = "score DOUBLE, offending ARRAY<STRUCT<start: BIGINT, end: BIGINT, probability: DOUBLE>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model that adds the ``weights`` of matching ``features`` to the log-odds.

    A length penalty of ``length_weight`` times the log of the document's sentence count is subtracted. It is 0
    unless the labels show that long documents contain predictive words by chance.
    """

    features: np.ndarray
    weights: np.ndarray
    length_weight: float = 0.0


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_bytes: int = 64 * 2**20,
    max_features: int = 2_000,
    sparsity: float = 0.1,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses a deduplicated uniform sample of at most ``max_examples`` documents and ``max_bytes`` of text.
    Spark counts all features and selects the ``max_features`` most associated with toxic documents; only their
    per-sentence occurrences are collected to the driver. ``sparsity`` sets the regularisation strength.

    Null labels and ids are ignored. If either class has no examples, the model classifies nothing as toxic.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("toxic").isin(0, 1)
    ).select("doc_id", "toxic")
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "toxic").limit(
        max_examples
    )
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    labelled = labelled.select("text", (col("toxic") == 1).alias("toxic"))
    with cached(bounded_sample(labelled, "text", max_examples, max_bytes)) as examples:
        features, log_ratios = _select_top_features(examples, max_features)
        if not len(features):
            return ToxicityModel(features, np.zeros(0))
        bags = examples.mapInArrow(
            lambda batches: _build_feature_bags(batches, features),
            "text_hash BIGINT, toxic BOOLEAN, n_sentences BIGINT, sentences ARRAY<INT>, features ARRAY<INT>",
        )
        # Sort so that row order cannot affect the model, even through floating-point rounding.
        collected = (
            bags.where("n_sentences > 0")
            .toArrow()
            .sort_by("toxic")
            .sort_by("text_hash")
        )
    # Adaptive elastic net: features with a higher log-ratio get a smaller penalty.
    return _fit_noisy_or(collected, features, sparsity / log_ratios**4)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the ``offending`` sentences for each input row.

    Offending sentences have a probability of at least ``threshold`` and are given as end-exclusive code-point
    offsets. If only the combined document score reaches the threshold, the highest-probability sentences are returned.
    Rows are scored independently, so null and duplicate ids are allowed. Null text and text without words score 0.
    """
    prediction = _make_scoring_udf(model, threshold)(text_or_empty())
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return docs.where(
        _make_scoring_udf(model, threshold)(text_or_empty())["score"] < threshold
    )


class _Sentences:
    """Sentence segmentation of a batch of texts. Splits at newlines and at whitespace after ``.``, ``!`` or ``?``."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = arrays.utf8_bytes(texts)
        self.words = arrays.Words.of(texts, arrays.ALPHANUMERIC)
        spaces = np.flatnonzero(~arrays.NOT_SPACE[self.data])
        breaks = spaces[
            (self.data[spaces] == ord("\n"))
            | np.isin(self.data[spaces - 1], list(b".!?"))
        ]
        self.cuts = arrays.distinct(np.concatenate([breaks, self.bounds]))
        word_offsets = arrays.distinct(
            np.searchsorted(self.words.first_bytes, self.cuts)
        )
        self.of_word = arrays.group_indices(np.diff(word_offsets))
        self.first_bytes = self.words.first_bytes[word_offsets[:-1]]
        self.per_text = np.diff(np.searchsorted(word_offsets, self.words.offsets))
        self.text_of = arrays.group_indices(self.per_text)

    def holding(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (sentence index, feature index) pairs, one per distinct matching word in the sentence."""
        word_idx, hashes = _word_features(self.words.vocabulary)
        feature_idx = arrays.find_sorted(features, hashes)
        counts = np.bincount(
            word_idx[feature_idx >= 0], minlength=len(self.words.vocabulary)
        )
        matched_words = np.flatnonzero(counts[self.words.codes])
        sentence_idx, word_idx = arrays.distinct_pairs(
            self.of_word[matched_words], self.words.codes[matched_words]
        )
        matched_features = feature_idx[feature_idx >= 0][
            arrays.concat_ranges(
                arrays.counts_to_offsets(counts)[word_idx], counts[word_idx]
            )
        ]
        return np.divmod(
            np.sort(
                np.repeat(sentence_idx, counts[word_idx]) * 2**32 + matched_features
            ),
            2**32,
        )

    def spans(self, sentence_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code-point offsets of the given sentences within their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.first_bytes[sentence_idx]
        ends = self.cuts[np.searchsorted(self.cuts, starts, "right")]
        text_starts = self.bounds[self.text_of[sentence_idx]]
        starts, ends, text_starts = (
            pos - np.searchsorted(continuations, pos)
            for pos in (starts, ends, text_starts)
        )
        return starts - text_starts, ends - text_starts


def _word_features(vocabulary: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, feature hash) pairs for each word and its stems, ordered by word index."""
    words = pc.utf8_lower(vocabulary.cast(pa.string()))
    suffix_lengths = range(1, _MAX_SUFFIX_LENGTH + 1)
    stems = [
        arrays.hash_strings(pc.utf8_slice_codeunits(words, 0, -length))
        for length in suffix_lengths
    ]
    # Invert whole-word hashes to distinguish a word from the identical stem of a longer word.
    hashes = np.column_stack([~arrays.hash_strings(words), *stems]).view(np.int64)
    feature_counts = (
        np.clip(
            pc.utf8_length(words).to_numpy() - _MIN_STEM_LENGTH, 0, _MAX_SUFFIX_LENGTH
        )
        + 1
    )
    return (
        arrays.group_indices(feature_counts),
        hashes[np.arange(_MAX_SUFFIX_LENGTH + 1) < feature_counts[:, None]],
    )


def _select_top_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features, sorted by hash, and their scores: the smoothed log-ratio of toxic to clean rates."""
    sums = (F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    words = (
        examples.mapInArrow(
            _word_doc_frequencies, "word BINARY, toxic BIGINT, clean BIGINT"
        )
        .groupBy("word")
        .agg(*sums)
    )
    with cached(words):
        n_toxic, n_clean = words.agg(*sums).first()
        counts = words.mapInArrow(
            _feature_doc_frequencies, "feature BIGINT, toxic BIGINT, clean BIGINT"
        )
        log_ratio = log(
            (col("toxic") + 2)
            / (col("clean") * try_divide(lit(n_toxic), lit(n_clean)) + 2)
        )
        scored = (
            counts.groupBy("feature")
            .agg(*sums)
            .select("feature", log_ratio.alias("leaning"))
            .where("leaning > 0")
        )
        top_features = (
            scored.orderBy(desc("leaning"), "feature")
            .limit(max_features)
            .toArrow()
            .sort_by("feature")
        )
    return top_features["feature"].to_numpy(), top_features["leaning"].to_numpy()


def _word_doc_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents that contain each word, per chunk."""
    for chunk in arrays.chunk_batches(batches):
        words = arrays.Words.of(chunk["text"], arrays.ALPHANUMERIC)
        text_idx, word_idx = arrays.distinct_pairs(
            arrays.group_indices(words.counts), words.codes
        )
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        toxic, clean = (
            np.bincount(word_idx[mask], minlength=len(words.vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"word": words.vocabulary, "toxic": toxic, "clean": clean}
        )


def _feature_doc_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_idx, hashes = _word_features(batch["word"])
        yield batch.select(["toxic", "clean"]).take(word_idx).add_column(
            0, "feature", pa.array(hashes)
        )


def _build_feature_bags(
    batches: Iterable[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Encode each document as its sentence count and its (sentence index, feature index) pairs."""
    for chunk in arrays.chunk_batches(batches):
        sentences = _Sentences(chunk["text"])
        sentence_idx, feature_idx = sentences.holding(features)
        text_idx = sentences.text_of[sentence_idx]
        pair_counts = np.bincount(text_idx, minlength=len(chunk))
        local_sentence_idx = (
            sentence_idx - arrays.counts_to_offsets(sentences.per_text)[text_idx]
        )
        yield pa.record_batch(
            {
                "text_hash": arrays.hash_strings(chunk["text"]).view(np.int64),
                "toxic": chunk["toxic"],
                "n_sentences": sentences.per_text,
                "sentences": arrays.list_array(
                    pair_counts, local_sentence_idx.astype(np.int32)
                ),
                "features": arrays.list_array(
                    pair_counts, feature_idx.astype(np.int32)
                ),
            }
        )


def _fit_noisy_or(
    bags: pa.Table, features: np.ndarray, penalties: np.ndarray
) -> ToxicityModel:
    is_toxic = bags["toxic"].to_numpy()
    n_sentences = bags["n_sentences"].to_numpy()
    bag_idx = arrays.group_indices(n_sentences)
    sentence_offsets = arrays.counts_to_offsets(n_sentences)[
        pc.list_parent_indices(bags["sentences"]).to_numpy()
    ]
    sentence_idx = sentence_offsets + pc.list_flatten(bags["sentences"]).to_numpy()
    feature_idx = pc.list_flatten(bags["features"]).to_numpy().astype(np.int64)
    neg_log_length = -np.log(n_sentences)[bag_idx]
    rng = np.random.default_rng(0)
    dropout_candidates = np.flatnonzero(is_toxic[bag_idx])

    def gradient(params: np.ndarray) -> np.ndarray:
        weights, length_weight = params[:-1], params[-1]
        logits = (
            _BIAS
            + length_weight * neg_log_length
            + np.bincount(sentence_idx, weights[feature_idx], len(bag_idx))
        )
        odds = np.exp(np.minimum(logits, 50))
        odds[dropout_candidates[rng.random(len(dropout_candidates)) < _DROPOUT]] = 0
        # A bag is clean with probability exp(-hazard), so the loss is hazard if clean, else -log(1 - exp(-hazard)).
        hazards = np.minimum(np.bincount(bag_idx, np.log1p(odds)) + _LABEL_NOISE, 500)
        logit_grads = (
            np.where(is_toxic, -1 / np.expm1(hazards), 1.0)[bag_idx] * odds / (1 + odds)
        )
        weight_grads = np.bincount(
            feature_idx, logit_grads[sentence_idx], len(features)
        ) + penalties * (1 + weights / 4)
        return np.append(weight_grads, np.sum(logit_grads * neg_log_length) + 1)

    params = minimize(
        gradient, np.zeros(len(features) + 1), steps=200, rate=0.3, lower=0
    )
    is_nonzero = params[:-1] > 0
    return ToxicityModel(
        features[is_nonzero], params[:-1][is_nonzero], float(params[-1])
    )


def _make_scoring_udf(model: ToxicityModel, threshold: float):
    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        chunks = arrays.chunk_batches(pa.table({"text": texts}).to_batches())
        return pa.concat_arrays(
            [_score_texts(chunk["text"], model, threshold) for chunk in chunks]
        )

    return predict_toxicity


def _score_texts(
    texts: pa.Array, model: ToxicityModel, threshold: float
) -> pa.StructArray:
    sentences = _Sentences(texts)
    text_idx = sentences.text_of
    sentence_idx, feature_idx = sentences.holding(model.features)
    weight_sums = np.bincount(sentence_idx, model.weights[feature_idx], len(text_idx))
    logits = (
        _BIAS - model.length_weight * np.log(sentences.per_text[text_idx]) + weight_sums
    )
    scores = 0.0 - np.expm1(
        -np.bincount(text_idx, np.logaddexp(0, logits), len(texts)).astype(float)
    )
    probs = sigmoid(logits)
    max_probs = np.zeros(len(texts))
    np.maximum.at(max_probs, text_idx, probs)
    flagged = np.flatnonzero(
        (scores >= threshold)[text_idx]
        & (probs >= np.minimum(max_probs, threshold)[text_idx])
    )
    spans = pa.StructArray.from_arrays(
        [*sentences.spans(flagged), probs[flagged]], ["start", "end", "probability"]
    )
    offending = arrays.list_array(
        np.bincount(text_idx[flagged], minlength=len(texts)), spans
    )
    return pa.StructArray.from_arrays([scores, offending], ["score", "offending"])
