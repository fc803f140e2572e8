"""Positional inverted index over a corpus, with exact phrase and proximity search.

The index is a postings table, partitioned by document into segments of a few megabytes of text. The segment size
bounds the length of a posting list, even for very frequent terms, and each segment is searched independently.

Most posting lists contain a single position, so writing one row per list would cost more than inverting the corpus.
All lists of a segment are therefore stored in one row, which also lets a search read them without a shuffle.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    size,
    xxhash64,
)

from eventlens.llm import arrays
from eventlens.llm.frames import DOCUMENT_KEY_TYPE, select_keyed_texts

SEGMENT_BYTES = 4 * 2**20
BLOCK_WORDS = 1_000_000
_CANDIDATE_BATCH_SIZE = 2_000_000

# One row per segment: document keys, word counts, terms, posting list sizes and the concatenated posting lists.
# Positions are word offsets from the start of the segment, delta-encoded within each list.
POSTINGS_SCHEMA = f"docs ARRAY<{DOCUMENT_KEY_TYPE}>, n_words ARRAY<BIGINT>, terms BINARY, sizes BINARY, gaps BINARY"
_TERM_SEPARATOR = b" "


def build_postings(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word into ``POSTINGS_SCHEMA`` rows without a shuffle. Write them to a table before searching."""

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _build_segment_postings,
            arrays.chunk_batches(batches, max_bytes=segment_bytes),
        )

    return select_keyed_texts(docs).mapInArrow(index_partition, POSTINGS_SCHEMA)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc`` and ``n_words`` for each indexed input row."""
    return index.select(inline(arrays_zip("docs", "n_words"))).withColumnRenamed(
        "docs", "doc"
    )


def extract_terms(text: Column) -> Column:
    """Tokenize text with the same rules as the index. Null text yields an empty array."""

    @arrow_udf("ARRAY<STRING>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = arrays.Words.of(texts, arrays.ALPHANUMERIC)
        return arrays.list_array(
            words.counts, words.vocabulary.cast(pa.string()).take(words.codes)
        )

    return tokenize(make_valid_utf8(text))


def search(
    index: DataFrame, phrases: DataFrame, slop: int = 0, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Find all matches of ``phrases`` (``item_id``, ``terms``) in the index.

    Returns ``doc``, ``item_id`` and the word offsets ``start`` and ``end`` (exclusive). A phrase matches when its terms
    appear in order within one document, with at most ``slop`` other words between them in total. The shortest match
    is returned for each start position. Empty phrases never match.

    Phrases are broadcast in blocks of about ``block_words`` words. Each block uses only its own terms' posting lists.
    """
    phrases = phrases.select("item_id", "terms").where(size("terms") > 0).distinct()
    n_blocks = math.ceil(
        (phrases.agg(F.sum(size("terms"))).first()[0] or 1) / block_words
    )
    block_id = pmod(xxhash64("item_id", "terms"), lit(n_blocks))
    matches = (
        _search_block(index, phrases.where(block_id == i), slop)
        for i in range(n_blocks)
    )
    return reduce(DataFrame.unionByName, matches)


def _build_segment_postings(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = arrays.Words.of(chunk["text"], arrays.ALPHANUMERIC)
    n_terms = len(words.vocabulary)
    frequencies = np.bincount(words.codes, minlength=n_terms)
    positions = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    ).astype(np.int32)
    gaps = np.diff(positions, prepend=0)
    list_offsets = arrays.counts_to_offsets(frequencies)[:-1]
    gaps[list_offsets] = positions[list_offsets]
    (terms,) = pc.binary_join(
        arrays.list_array([n_terms], words.vocabulary), _TERM_SEPARATOR
    )
    return pa.record_batch(
        {
            "docs": arrays.list_array([len(chunk)], chunk["doc"]),
            "n_words": arrays.list_array([len(chunk)], words.counts),
            "terms": [zstandard.compress(terms.as_py(), 1)],
            "sizes": [arrays.pack_integers(frequencies, width=4)],
            "gaps": [arrays.pack_integers(gaps, width=4)],
        }
    )


def _search_block(index: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    block = phrases.toArrow()
    terms = block["terms"].combine_chunks()
    broadcast_phrases = index.sparkSession.sparkContext.broadcast(
        (
            block["item_id"].combine_chunks(),
            pc.list_value_length(terms).to_numpy(),
            terms.flatten().dictionary_encode(),
        )
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, lengths, words = broadcast_phrases.value
        for postings in (row for batch in batches for row in batch.to_struct_array()):
            segment = _Segment(postings, words.dictionary)
            phrase_idx, start, end = segment.matches(lengths, words, slop)
            doc_idx = np.searchsorted(segment.document_ends, start, "right")
            doc_start = np.append(0, segment.document_ends)[doc_idx]
            matches = {
                "doc": segment.docs.take(doc_idx),
                "item_id": item_ids.take(phrase_idx),
            }
            matches = pa.record_batch(
                {**matches, "start": start - doc_start, "end": end - doc_start}
            )
            yield matches.filter(end <= segment.document_ends[doc_idx])

    item_type = phrases.schema["item_id"].dataType.simpleString()
    return index.mapInArrow(
        search_partition,
        f"doc {DOCUMENT_KEY_TYPE}, item_id {item_type}, start BIGINT, end BIGINT",
    )


class _Segment:
    """Decoded posting lists for the query terms in one segment.

    Postings are stored as sorted 64-bit integers, with the term id in the high 32 bits and the position in the low 32.
    """

    def __init__(self, postings: pa.StructScalar, query_terms: pa.StringArray):
        sizes = arrays.unpack(postings["sizes"], width=4)
        terms = pc.split_pattern(
            pa.array([zstandard.decompress(postings["terms"].as_py())]), _TERM_SEPARATOR
        )
        terms = terms.flatten()[: len(sizes)]
        term_idx = np.flatnonzero(
            pc.is_in(terms, query_terms.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )
        )
        self.terms = terms.take(term_idx).cast(pa.string())
        self.sizes = sizes[term_idx]
        self.heads = arrays.counts_to_offsets(self.sizes)
        gaps = arrays.unpack(postings["gaps"], width=4)[
            arrays.concat_ranges(arrays.counts_to_offsets(sizes)[term_idx], self.sizes)
        ]
        prefix_sums = arrays.counts_to_offsets(gaps)
        self.positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self.heads[:-1]], self.sizes
        )
        self.postings = np.append(
            arrays.group_indices(self.sizes) * 2**32 + self.positions, 2**62
        )
        self.docs = postings["docs"].values
        self.document_ends = np.cumsum(postings["n_words"].values.to_numpy())

    def matches(
        self, lengths: np.ndarray, words: pa.DictionaryArray, slop: int
    ) -> np.ndarray:
        """Return matches as a 3 x N array of phrase indices, start positions and end positions.

        ``words`` holds the concatenated terms of all phrases, and ``lengths`` holds each phrase's term count.
        """
        term_ids = (
            pc.index_in(words.dictionary, self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[words.indices]
        )
        frequencies = np.append(self.sizes, 0)[term_ids]
        offsets = arrays.counts_to_offsets(lengths)[:-1]
        rarest_first = np.argsort(arrays.group_indices(lengths) * 2**32 + frequencies)
        anchors = rarest_first[offsets]
        results = [np.zeros((3, 0), np.int64)]
        for batch in arrays.bounded_slices(
            frequencies[anchors] * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            # Candidate starts are the rarest term's positions, minus its offset in the phrase and up to `slop` words.
            counts = frequencies[anchors[batch]]
            phrase_idx = batch.start + arrays.group_indices(counts)
            start = (
                self.positions[
                    arrays.concat_ranges(self.heads[term_ids[anchors[batch]]], counts)
                ]
                - (anchors - offsets)[phrase_idx]
            )
            starts = start[:, None] - np.arange(slop + 1)
            phrase_idx, start = np.divmod(
                arrays.distinct((phrase_idx[:, None] * 2**32 + starts)[starts >= 0]),
                2**32,
            )
            step = 1
            while (lengths[phrase_idx] > step).any():
                word_idx = rarest_first[
                    offsets[phrase_idx] + np.minimum(step, lengths[phrase_idx] - 1)
                ]
                expected = start + word_idx - offsets[phrase_idx]
                within_slop = (
                    self._next_position(term_ids[word_idx], expected) <= expected + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
                step = step + 1
            end = self._in_order_ends(
                term_ids, offsets[phrase_idx], lengths[phrase_idx], start
            )
            results.append(
                np.array([phrase_idx, start, end])[
                    :, end - start <= lengths[phrase_idx] + slop
                ]
            )
        return np.concatenate(results, axis=1)

    def _in_order_ends(
        self,
        term_ids: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        start: np.ndarray,
    ):
        """Return each phrase's end position, matching its first term at ``start`` and the rest greedily in order."""
        end = np.where(
            self._next_position(term_ids[offsets], start) == start, start + 1, 2**31
        )
        for i in range(1, lengths.max(initial=0)):
            active = lengths > i
            end[active] = (
                self._next_position(term_ids[offsets[active] + i], end[active]) + 1
            )
        return end

    def _next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or an out-of-range sentinel if none."""
        next_postings = self.postings[
            np.searchsorted(self.postings, term_ids * 2**32 + min_positions)
        ]
        return np.minimum(next_postings - term_ids * 2**32, 2**31)
