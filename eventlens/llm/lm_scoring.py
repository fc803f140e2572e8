"""Stupid Backoff language model scoring (Brants et al., 2007), implemented by joining n-grams to their count table.

    documents --explode--> n-grams --sum by hash partition--> count table
                              +-----------join by hash partition---+--> counts --sum per document--> scores

Every word produces an n-gram of each order, so one row per n-gram would be many times the size of the corpus. Instead,
documents are hashed into segments, n-gram counts are pre-aggregated per segment, and those for the same hash partition
are shuffled as a single row of packed columns. A frequent n-gram therefore reaches its partition only once per
segment, which limits skew, and no table is broadcast or collected.

N-grams are keyed by their full 64-bit hash. With N distinct n-grams, each has a collision probability of N / 2**64.
The keys take more space than the texts, so the join processes the lower half of the hash partitions first, saves their
counts and releases their shuffle files before processing the upper half.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, try_divide, xxhash64

from eventlens.llm import arrays
from eventlens.llm.frames import text_or_empty
from eventlens.session import releasing_shuffles, new_scratch_path
from eventlens.sources.folders import create_table

SEGMENT_BYTES = 5 * 2**20
_ROW_BYTES = 16


def score_documents(
    docs: DataFrame,
    reference: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_backoffs``, ``log10_score`` and ``perplexity`` for each input row.

    Words are split on ASCII whitespace, with A to Z lowercased. A word's score is the count of the n-gram ending at
    it divided by the count of that n-gram's prefix, using up to ``order`` words of the document. An unseen n-gram
    backs off to ``discount`` times the score of the next shorter one, and an out-of-vocabulary word to ``discount``
    divided by the total word count.

    Counts come from all texts in ``reference``. If it is omitted they come from ``docs``, excluding the occurrence
    being scored (leave-one-out), so that no n-gram contributes to its own score.

    A text that is null or has no words scores 0 and has a null perplexity. Duplicate rows are counted and scored once
    per occurrence, and ids may be null.
    """
    n_segments = _estimate_num_partitions(docs, segment_bytes)
    n_reference_segments = (
        0 if reference is None else _estimate_num_partitions(reference, segment_bytes)
    )
    n_partitions = max(n_segments, n_reference_segments)
    self_count = int(reference is None)
    segments = _group_by_segment(docs, n_segments)

    def shuffle_ngrams(
        grouped_texts: GroupedData, partition_range: range
    ) -> GroupedData:
        ngrams = grouped_texts.applyInArrow(
            lambda segment: _partition_ngram_counts(
                segment, order, n_partitions, partition_range
            ),
            "segment BIGINT, partition BIGINT, keys BINARY, counts BINARY",
        )
        return ngrams.repartition(n_partitions, "partition").groupBy("partition")

    def join_counts(partition_range: range) -> DataFrame:
        ngrams = shuffle_ngrams(segments, partition_range)
        reference_ngrams = (
            ngrams
            if reference is None
            else shuffle_ngrams(
                _group_by_segment(reference, n_reference_segments), partition_range
            )
        )
        count_table = reference_ngrams.applyInArrow(
            lambda partition: _merge_counts(partition, self_count),
            "partition BIGINT, keys BINARY, counts BINARY",
        )
        cogrouped = ngrams.cogroup(
            count_table.repartition(n_partitions, "partition").groupBy("partition")
        )
        return cogrouped.applyInArrow(
            _lookup_counts, "segment BIGINT, partition BIGINT, counts BINARY"
        )

    with releasing_shuffles(docs.sparkSession):
        lower_counts = create_table(
            join_counts(range(n_partitions // 2)),
            new_scratch_path(docs.sparkSession, "ngram-counts"),
        )
    counts = lower_counts.unionByName(
        join_counts(range(n_partitions // 2, n_partitions))
    )
    scores = segments.cogroup(
        counts.repartition(n_segments, "segment").groupBy("segment")
    ).applyInArrow(
        lambda segment, lookup_results: _sum_scores(
            segment, lookup_results, order, discount
        ),
        "doc_id BIGINT, n_words BIGINT, n_backoffs BIGINT, log10_score DOUBLE",
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )


def _estimate_num_partitions(docs: DataFrame, segment_bytes: int) -> int:
    total_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 0
    )
    return max(
        math.ceil(total_bytes / segment_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def _group_by_segment(docs: DataFrame, n_segments: int) -> GroupedData:
    """Group documents into segments by content hash, so that recomputing a segment is deterministic."""
    segment = pmod(xxhash64("doc_id", "text"), lit(n_segments)).alias("segment")
    segmented_docs = docs.select(
        segment, col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return segmented_docs.repartition(n_segments, "segment").groupBy("segment")


class _Ngrams:
    """A segment's n-gram keys and a mask of the words that end an n-gram, for each order starting at 0.

    Order 0 is the empty n-gram. It ends at every word, so its count is the corpus size.
    """

    def __init__(self, segment: pa.Table, order: int):
        words = arrays.Words.of(segment["text"].combine_chunks(), arrays.NOT_SPACE)
        word_hashes = words.hashes()
        positions = arrays.concat_ranges(np.ones(len(segment), int), words.counts)
        self.n_words = words.counts
        self.ends, self.keys = [], []
        ngram_hashes = np.zeros(len(word_hashes), np.uint64)
        for length in range(order + 1):
            self.ends.append(positions >= length)
            self.keys.append(ngram_hashes[self.ends[-1]])
            ngram_hashes = (
                arrays.extend_hashes(np.roll(ngram_hashes, 1), word_hashes)
                if length < order
                else None
            )


def _partition_ngram_counts(
    segment: pa.Table, order: int, n_partitions: int, partition_range: range
) -> pa.Table:
    """Count each distinct n-gram in a segment and emit one packed row per hash partition in ``partition_range``."""
    keys = np.concatenate(_Ngrams(segment, order).keys)
    keys.sort()
    key_starts = arrays.run_starts(keys)
    keys, counts = keys[key_starts], np.diff(key_starts, append=len(keys))
    # Partitions are equal-width key ranges, so concatenating their lookup results preserves key order.
    partitions = (keys >> np.uint64(32)).view(np.int64) * n_partitions >> 32
    in_range = slice(
        *np.searchsorted(partitions, [partition_range.start, partition_range.stop])
    )
    keys, counts, partitions = keys[in_range], counts[in_range], partitions[in_range]
    partition_starts = arrays.run_starts(partitions)
    row_slices = list(map(slice, partition_starts, [*partition_starts[1:], len(keys)]))
    return pa.table(
        {
            "segment": pa.repeat(segment["segment"][0], len(row_slices)),
            "partition": partitions[partition_starts],
            "keys": pa.array(
                [_pack_keys(keys[row_slice]) for row_slice in row_slices], pa.binary()
            ),
            "counts": pa.array(
                [arrays.pack_integers(counts[row_slice]) for row_slice in row_slices],
                pa.binary(),
            ),
        }
    )


def _merge_counts(partition: pa.Table, self_count: int) -> pa.Table:
    """Merge per-segment counts into one partition of the count table, omitting zero counts."""
    keys = np.concatenate([_unpack_keys(deltas) for deltas in partition["keys"]])
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    counts = np.concatenate([arrays.unpack(counts) for counts in partition["counts"]])[
        sort_indices
    ]
    key_starts = arrays.run_starts(keys)
    totals = np.add.reduceat(counts, key_starts) - self_count
    packed = {
        "keys": [_pack_keys(keys[key_starts[totals > 0]])],
        "counts": [arrays.pack_integers(totals[totals > 0])],
    }
    return pa.table({"partition": partition["partition"][:1], **packed})


def _lookup_counts(ngrams: pa.Table, count_table: pa.Table) -> pa.Table:
    """Look up the corpus count for each row's keys within one hash partition, preserving key order."""
    corpus_keys = _unpack_and_concat(count_table["keys"]).view(np.uint64).cumsum()
    totals = np.append(_unpack_and_concat(count_table["counts"]), 0)
    packed_counts = [
        arrays.pack_integers(
            totals[arrays.find_sorted(corpus_keys, _unpack_keys(deltas))]
        )
        for deltas in ngrams["keys"]
    ]
    return ngrams.select(["segment", "partition"]).append_column(
        "counts", pa.array(packed_counts, pa.binary())
    )


def _sum_scores(
    segment: pa.Table, lookup_results: pa.Table, order: int, discount: float
) -> pa.Table:
    ngrams = _Ngrams(segment, order)
    distinct_keys = arrays.distinct(np.concatenate(ngrams.keys))
    corpus_counts = _unpack_and_concat(lookup_results.sort_by("partition")["counts"])
    total_words = int(ngrams.n_words.sum())
    context_counts = np.full(total_words, corpus_counts[0] if total_words else 0)
    ratio = 1 / np.maximum(context_counts, 1)
    backoffs = np.zeros(total_words, np.int16)
    for end_mask, keys in zip(ngrams.ends[1:], ngrams.keys[1:]):
        counts = np.zeros(total_words, np.int64)
        sort_indices = np.argsort(keys)
        counts[np.flatnonzero(end_mask)[sort_indices]] = corpus_counts[
            np.searchsorted(distinct_keys, keys[sort_indices])
        ]
        seen = counts > 0
        ratio[seen] = counts[seen] / np.maximum(context_counts[seen], counts[seen])
        backoffs = np.where(seen, 0, backoffs + end_mask)
        context_counts = np.roll(counts, 1)
    doc_indices = arrays.group_indices(ngrams.n_words)
    log_scores = np.log10(ratio) + backoffs * math.log10(discount)
    return pa.table(
        {
            "doc_id": segment["doc_id"],
            "n_words": ngrams.n_words,
            "n_backoffs": np.bincount(doc_indices, backoffs, len(segment)).astype(
                np.int64
            ),
            "log10_score": np.bincount(doc_indices, log_scores, len(segment)).astype(
                float
            ),
        }
    )


def _pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode sorted keys so that they pack as smaller integers."""
    return arrays.pack_integers(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(deltas: pa.BinaryScalar) -> np.ndarray:
    return arrays.unpack(deltas).view(np.uint64).cumsum()


def _unpack_and_concat(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(arrays.unpack, column)])
