"""Vectorised text handling inside tasks: bounded chunks of Arrow batches, and words as integer codes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

CHUNK_BYTES = 2 * 2**20

# The bytes of UTF-8 that make up a word: all but ASCII white space, or only letters, digits and non-ASCII characters.
NOT_SPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def bounded_slices(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose weights add up to at most ``budget``. A heavier element is a slice of its own."""
    ends = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - weights[start] + budget, "right")),
        )
        yield slice(start, stop)
        start = stop


def chunk_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``max_bytes`` of text. A longer text comes alone and whole."""
    for batch in batches:
        for rows in bounded_slices(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[rows]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive groups starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for every pair, laid end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of some consecutive groups, the number of its group."""
    return np.repeat(np.arange(len(counts)), counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The indices at which a run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. Sorting is several times faster than ``np.unique`` when most values differ."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct pairs of numbers from 0 to 2**31."""
    return np.divmod(distinct(first * 2**32 + second), 2**32)


def find_sorted(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each wanted value in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[at] == wanted, at, -1)


def list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def pack_integers(numbers: np.ndarray, width: int = 8) -> bytes:
    """Compress numbers of ``width`` bytes plane by plane, which leaves almost nothing of their leading zeros."""
    planes = np.ascontiguousarray(
        numbers.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T
    )
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: pa.BinaryScalar, width: int = 8) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        width, -1
    )
    return np.stack(planes, axis=1).reshape(-1).view(f"<i{width}")


def hash_strings(strings: pa.Array) -> np.ndarray:
    digests = map(
        xxhash.xxh3_64_intdigest,
        strings.cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    return np.fromiter(digests, np.uint64, len(strings))


def extend_hashes(prefixes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of sequences that are one element longer, by the finaliser of SplitMix64."""
    mixed = prefixes * np.uint64(0x9E3779B97F4A7C15) + following
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts laid end to end, and the offsets at which they start and end."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """The words of some texts. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray
    first_bytes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray) -> "Words":
        """Lower-case A to Z and take the longest runs of ``word_bytes``."""
        data, bounds = utf8_bytes(pc.ascii_lower(texts))
        inside = word_bytes[data]
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        lasts = np.flatnonzero(inside & ~joined[1:])
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(lasts - starts + 1).astype(np.int32)),
            pa.py_buffer(data[inside]),
        ]
        coded = pa.Array.from_buffers(
            pa.binary(), len(starts), buffers
        ).dictionary_encode()
        return cls(
            coded.dictionary,
            coded.indices.to_numpy(),
            np.searchsorted(starts, bounds),
            starts,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, in the order of the texts."""
        return hash_strings(self.vocabulary)[self.codes]
