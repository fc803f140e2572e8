"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

counts = count_tokens(docs, vocabularies)
store = TokenTotalsStore(spark, folder)
store.commit("crawl-17", deltas_for_insert(counts))
deltas = deltas_for_update(counts_before, counts_after).unionByName(deltas_for_delete(deleted_counts))
store.commit("cleanup-17", deltas)
store.totals()
"""

import base64
import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import quote, unquote

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    greatest,
    least,
    lit,
    map_from_arrays,
    raise_error,
    when,
)

from eventlens.llm import arrays
from eventlens.llm.frames import text_or_empty
from eventlens.sources.folders import (
    append_segment,
    empty_dataframe,
    read_folder,
    list_visible_names,
)

GROUP_KEYS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source STRING, lang STRING, tokenizer STRING, n_docs BIGINT, n_tokens BIGINT"
)

# The published pre-tokenization pattern for byte-level BPE.
_BYTE_BPE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# That pattern overflows the regex engine's stack on very long runs, so text is encoded in chunks. A chunk ends before
# a word's leading space, a boundary no token spans. A split is forced only after 100,000 characters without one.
_CHUNK_CHARS = 100_000
_CHUNK_PATTERN = re.compile(
    rf".{{1,{_CHUNK_CHARS}}}(?= \S|\Z)|.{{1,{_CHUNK_CHARS}}}", re.DOTALL
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file: BPE ranks (``.tiktoken``), ``.json`` or a SentencePiece ``.model``."""

    file_name: str
    contents: bytes

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a local tokenizer file. Its contents are later broadcast, so executors do not need the file."""
        path = Path(path)
        if path.suffix not in (".tiktoken", ".json", ".model"):
            raise ValueError(f"Unknown kind of tokenizer file: {path}")
        return cls(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """Version id that includes a content hash, so counts from different vocabularies are never summed together."""
        return f"{Path(self.file_name).stem}@{hashlib.sha256(self.contents).hexdigest()[:12]}"

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function. It adds no special tokens and treats any in the input as plain text."""
        if self.file_name.endswith(".model"):
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.contents)
            return lambda text: len(processor.encode(text))
        if self.file_name.endswith(".json"):
            tokenizer = tokenizers.Tokenizer.from_buffer(self.contents)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.contents.splitlines())
        }
        encoding = tiktoken.Encoding(
            self.file_name,
            pat_str=_BYTE_BPE_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return lambda text: sum(
            len(encoding.encode_ordinary(chunk))
            for chunk in _CHUNK_PATTERN.findall(text)
        )


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` for each input row and vocabulary.

    Null or empty text has zero tokens. Rows are not deduplicated, and null ids, sources and languages are preserved.
    """
    broadcast_files = docs.sparkSession.sparkContext.broadcast(
        [(vocab.file_name, vocab.contents) for vocab in vocabularies]
    )

    @arrow_udf("ARRAY<BIGINT>")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counters = []
        for texts in batches:
            counters = counters or [
                Vocabulary(*file).counter() for file in broadcast_files.value
            ]
            counts = []
            for chunk in arrays.chunk_batches(pa.table({"text": texts}).to_batches()):
                chunk_texts = chunk["text"].to_pylist()
                counts.extend(
                    zip(*(list(map(counter, chunk_texts)) for counter in counters))
                )
            yield pa.array(counts, pa.list_(pa.int64()))

    versions = lit([vocab.version for vocab in vocabularies])
    counts_by_version = map_from_arrays(versions, count_tokens_udf(text_or_empty()))
    doc_counts = docs.select(
        "doc_id", "source", "lang", counts_by_version.alias("counts")
    )
    return doc_counts.select(
        "doc_id",
        "source",
        "lang",
        explode_outer("counts").alias("tokenizer", "n_tokens"),
    )


def deltas_for_insert(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents with the given token counts."""
    return _signed_deltas(counts, 1)


def deltas_for_delete(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents. Requires their previously committed counts, not their text."""
    return _signed_deltas(counts, -1)


def deltas_for_update(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace the old counts with the new ones. The source or language may also change."""
    return deltas_for_delete(before).unionByName(deltas_for_insert(after))


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    token_delta = sign * coalesce(col("n_tokens").cast("bigint"), lit(0))
    return counts.select(
        *GROUP_KEYS,
        lit(sign).cast("bigint").alias("n_docs"),
        token_delta.alias("n_tokens"),
    )


@dataclass(frozen=True)
class TokenTotalsStore:
    """Versioned token totals stored in a directory. Supports only one writer at a time.

    Each batch writes a new snapshot of the small totals table, named after the batch. A single atomic rename publishes
    the totals and records the batch, so a crash can neither lose a committed batch nor apply it twice.
    """

    spark: SparkSession
    folder: str

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [unquote(name.partition("-")[2]) for name in self._versions()]

    def commit(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Apply deltas to the totals, idempotently per ``batch_id``. Return whether this call committed the batch.

        A batch that would make any total negative fails and leaves the totals unchanged.
        """
        if str(batch_id) in self.batches():
            return False
        grouped = (
            self.totals()
            .unionByName(deltas.select(*GROUP_KEYS, "n_docs", "n_tokens"))
            .groupBy(*GROUP_KEYS)
        )
        totals = grouped.agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        )
        negative_total_error = raise_error(
            lit(f"Batch {batch_id} removes documents or tokens that were never added")
        )
        is_nonzero = when(
            least("n_docs", "n_tokens") < 0, negative_total_error
        ).otherwise(greatest("n_docs", "n_tokens") > 0)
        version_name = f"{len(self._versions()):010d}-{quote(str(batch_id), safe='')}"
        return append_segment(totals.where(is_nonzero), self.folder, version_name)

    def totals(self, as_of: str | int | None = None) -> DataFrame:
        """Return document and token totals by source, language and tokenizer.

        Reads the latest snapshot, or the one committed by batch ``as_of``. Null sources and languages are valid
        grouping keys. Groups whose documents have all been deleted are omitted.
        """
        versions = self._versions()
        if as_of is not None:
            versions = versions[: self.batches().index(str(as_of)) + 1]
        if not versions:
            return empty_dataframe(self.spark, TOTALS_SCHEMA)
        return read_folder(self.spark, f"{self.folder}/{versions[-1]}", TOTALS_SCHEMA)

    def _versions(self) -> list[str]:
        names = sorted(list_visible_names(self.spark, self.folder))
        if any(
            not name.startswith(f"{version:010d}-")
            for version, name in enumerate(names)
        ):
            raise RuntimeError(
                f"{self.folder} is not one unbroken ledger; did two jobs write to it at once?"
            )
        return names
