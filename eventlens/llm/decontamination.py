"""Detect benchmark (``item_id``, ``text``) contamination in a training corpus using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from eventlens.llm import positional_index
from eventlens.llm.frames import join_documents, unpack_documents
from eventlens.session import materialize
from eventlens.sources.folders import scratch_tables


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and matched ``spans`` for each input row.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. A document
    word counts as a hit if it falls within a window match, which may include up to ``slop`` intervening words. Spans
    are zero-based, end-exclusive word offsets.

    Null texts in either input are treated as empty. Items with a null id produce hits but are omitted from
    ``item_ids``. Rows with null or duplicate ids are each evaluated on their own text.
    """
    return (
        _index_and_search(docs, benchmark, window_words, slop)
        .select("doc.doc_id", "*")
        .drop("doc")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows with any ``find_contamination`` hits and return the rest unchanged."""
    contaminated = (
        _index_and_search(docs, benchmark, window_words, slop)
        .where("n_hit > 0")
        .select("doc")
    )
    return unpack_documents(join_documents(docs, contaminated, "left_anti"))


def build_contamination_report(
    index: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Build the ``find_contamination`` report, keyed by ``doc``, from a stored index reusable across benchmarks."""
    matches = positional_index.search(
        index, build_benchmark_windows(benchmark, window_words), slop
    )
    hit_words = matches.select(
        "doc", "item_id", explode(sequence("start", col("end") - 1)).alias("word")
    )
    doc_hits = hit_words.groupBy("doc").agg(
        collect_set("item_id").alias("items"), collect_set("word").alias("hits")
    )
    report = positional_index.get_indexed_documents(index).join(doc_hits, "doc", "left")
    report = report.withColumns(
        {name: sort_array(coalesce(name, array())) for name in ("items", "hits")}
    )
    next_positions = transform("hits", lambda position: position + 1)
    starts = array_except("hits", next_positions)
    ends = array_except(next_positions, "hits")
    return report.select(
        "doc",
        "n_words",
        size("hits").cast("bigint").alias("n_hit"),
        col("items").alias("item_ids"),
        arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
    )


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Build phrase queries (``item_id``, ``terms``) from sliding windows over each benchmark item."""
    items = benchmark.select(
        "item_id", positional_index.extract_terms(col("text")).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    return items.select("item_id", explode(windows).alias("terms"))


def _index_and_search(
    docs: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> DataFrame:
    with scratch_tables(docs.sparkSession, "postings") as materialize_fn:
        index = materialize_fn(positional_index.build_postings(docs))
        return materialize(
            build_contamination_report(index, benchmark, window_words, slop)
        )
