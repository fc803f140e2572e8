"""Deduplicate runs of lines using a suffix array over the corpus's line id sequences, keeping the first occurrence.

Lines are split on ``\\n`` and matched exactly. Blank lines are skipped: they neither match nor interrupt a run, and
are deleted only when inside one. The corpus is ordered by ``doc_id`` and then by line, and a run may duplicate an
earlier one in the same document.

Line-level matching misses a passage pasted into the middle of a line. With ``unit=SENTENCES`` each sentence is treated
as a line, which detects the complete sentences of such a passage at the cost of several times as many rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    inline,
    lag,
    least,
    length,
    lit,
    ltrim,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from eventlens.llm.frames import (
    join_documents,
    select_keyed_texts,
    let,
    unpack_documents,
)
from eventlens.llm.suffix_array import find_longest_repeats, build_suffix_array
from eventlens.operators.joins import join_summary
from eventlens.session import materialize, releasing_shuffles
from eventlens.sources.folders import MaterializeFn, scratch_tables

_WHITESPACE = " \t\n\v\f\r"

# A line found in this many documents is boilerplate regardless of length. Below that, a match may be coincidental.
COMMON_LINE_MIN_DOCS = 4


@dataclass(frozen=True)
class SplitUnit:
    """Unit of deduplication. ``cut`` is the split regex, and joining the pieces with ``glue`` restores the text."""

    cut: str
    glue: str


LINES = SplitUnit(cut="\n", glue="\n")
# A line break or the space after a sentence is a separate blank piece, so it is preserved at the ends of a deleted run.
SENTENCES = SplitUnit(cut=r"(?=\n)|(?= )(?<=[.!?])|(?<=\n|[.!?] )", glue="")


def dedup_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 50,
    unit: SplitUnit = LINES,
    common_docs: int | None = COMMON_LINE_MIN_DOCS,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, its ``n_chars`` and ``n_lines_deleted`` for each input row.

    A run is deleted if it also starts earlier in the corpus and has at least ``min_lines`` lines and ``min_chars``
    characters, excluding line breaks and blank lines. ``min_chars`` does not apply to a run of common lines, each of
    which appears in at least ``common_docs`` documents. Pass ``common_docs=None`` to disable this exemption.

    Null and empty texts are left unchanged, as are rows with a null id, which cannot be ordered. Rows with the same
    id and text count as one document and get the same result; different texts with the same id are ordered by hash.
    """
    deduped = _dedup_document_lines(docs, min_lines, min_chars, unit, common_docs)
    n_chars = coalesce(length("text"), lit(0)).cast("bigint").alias("n_chars")
    return deduped.select("doc.doc_id", "text", n_chars, "n_lines_deleted")


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 50,
    unit: SplitUnit = LINES,
    common_docs: int | None = COMMON_LINE_MIN_DOCS,
) -> DataFrame:
    """Replace each document's text with its ``dedup_lines`` result and drop documents that become blank.

    If an ``n_chars`` column exists, it is updated for the modified texts.
    """
    is_unchanged = col("n_lines_deleted") == 0
    updates = {"text": col("text")}
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updates["n_chars"] = when(is_unchanged, col("document.n_chars")).otherwise(
            length("text").cast(n_chars_type)
        )
    deduped = _dedup_document_lines(docs, min_lines, min_chars, unit, common_docs)
    return unpack_documents(
        deduped.where(is_unchanged | _is_non_blank(col("text"))), **updates
    )


def find_repeated_runs(
    docs: DataFrame, unit: SplitUnit = LINES, common_docs: int | None = None
) -> DataFrame:
    """Find maximal runs that also start earlier, as ``doc``, ``first`` (0-based non-blank line index) and ``n_lines``.

    Maximal sub-runs whose lines each appear in at least ``common_docs`` documents are included, flagged ``is_common``.
    """
    sequence_window = Window.partitionBy("start")
    position = col("position")

    def build_run(end_col: str, is_common: bool) -> Column:
        is_continuation = col(end_col).eqNullSafe(
            lag(end_col).over(sequence_window.orderBy(position))
        )
        n_lines = when(~is_continuation, col(end_col) - position).cast("int")
        return struct(n_lines.alias("n_lines"), lit(is_common).alias("is_common"))

    with releasing_shuffles(docs.sparkSession), scratch_tables(
        docs.sparkSession, "line-dedup", "zstd"
    ) as store:
        sequences = _build_line_id_sequences(docs, unit, common_docs, store)
        suffixes = build_suffix_array(sequences.drop("doc", "line", "is_common"), store)
        repeats = sequences.join(find_longest_repeats(suffixes, store), "position")
        end = position + col("length")
        next_uncommon = F.min(when(~col("is_common"), position)).over(
            sequence_window.orderBy(position.desc())
        )
        with_ends = repeats.withColumns(
            {"end": end, "common_end": least(end, next_uncommon)}
        )
        runs = with_ends.withColumn(
            "runs", array(build_run("end", False), build_run("common_end", True))
        )
        return materialize(
            runs.select("doc", col("line").alias("first"), inline("runs")).where(
                "n_lines > 0"
            )
        )


def _build_line_id_sequences(
    docs: DataFrame, unit: SplitUnit, common_docs: int | None, store: MaterializeFn
) -> DataFrame:
    """Build id sequences of consecutive duplicated lines. Unique lines are omitted, as no repeat can span them."""
    digests = transform(
        F.filter(split("text", unit.cut), _is_non_blank), lambda line: unhex(md5(line))
    )
    documents = select_keyed_texts(docs.where(col("doc_id").isNotNull())).select(
        "doc", digests.alias("digests")
    )
    lines = store(
        documents.distinct().select(
            "doc", posexplode("digests").alias("line", "digest")
        )
    )
    is_common = (
        lit(False) if common_docs is None else count_distinct("doc") >= common_docs
    )
    counts = lines.groupBy("digest").agg(
        count("*").alias("count"), is_common.alias("is_common")
    )
    duplicate_digests = counts.where("count > 1").sortWithinPartitions("digest")
    line_ids = duplicate_digests.select(
        "digest", "is_common", monotonically_increasing_id().alias("symbol")
    )
    duplicate_lines = join_summary(lines, line_ids, "digest")
    sorted_lines = (
        duplicate_lines.drop("digest")
        .repartitionByRange("doc")
        .sortWithinPartitions("doc", "line")
    )
    indexed_lines = sorted_lines.withColumn("position", monotonically_increasing_id())
    sequence_window = Window.partitionBy("doc", col("position") - col("line"))
    bounds = {
        "start": F.min("position").over(sequence_window),
        "stop": F.max("position").over(sequence_window) + 1,
    }
    return store(indexed_lines.withColumns(bounds))


def _dedup_document_lines(
    docs: DataFrame,
    min_lines: int,
    min_chars: int,
    unit: SplitUnit,
    common_docs: int | None,
) -> DataFrame:
    runs = find_repeated_runs(docs, unit, common_docs).where(
        col("n_lines") >= min_lines
    )
    runs_by_doc = runs.groupBy("doc").agg(
        collect_list(struct("first", "n_lines", "is_common")).alias("runs")
    )
    text = col("document.text")
    unchanged = struct(
        text.alias("text"), lit(0).cast("bigint").alias("n_lines_deleted")
    )
    rewritten = let(
        split(text, unit.cut),
        lambda lines: _remove_runs(lines, col("runs"), min_chars, unit.glue),
    )
    result = when(col("runs").isNull(), unchanged).otherwise(rewritten)
    return (
        join_documents(docs, runs_by_doc, "left")
        .withColumn("outcome", result)
        .select("doc", "document", "outcome.*")
    )


def _remove_runs(lines: Column, runs: Column, min_chars: int, separator: str) -> Column:
    indices = sequence(lit(0), size(lines) - 1)

    def find_indices_to_delete(non_blank_indices: Column) -> Column:
        def get_run_indices(run: Column) -> Column:
            return F.slice(non_blank_indices, run["first"] + 1, run["n_lines"])

        def count_chars(run: Column) -> Column:
            return aggregate(
                get_run_indices(run), lit(0), lambda acc, i: acc + length(lines[i])
            )

        runs_to_delete = transform(
            F.filter(
                runs, lambda run: run["is_common"] | (count_chars(run) >= min_chars)
            ),
            get_run_indices,
        )
        return flatten(
            transform(
                runs_to_delete, lambda run: sequence(array_min(run), array_max(run))
            )
        )

    def build_result(retained_indices: Column) -> Column:
        text = array_join(transform(retained_indices, lambda i: lines[i]), separator)
        return struct(
            text.alias("text"),
            (size(lines) - size(retained_indices))
            .cast("bigint")
            .alias("n_lines_deleted"),
        )

    deleted_indices = let(
        F.filter(indices, lambda i: _is_non_blank(lines[i])), find_indices_to_delete
    )
    return let(array_except(indices, deleted_indices), build_result)


def _is_non_blank(text: Column) -> Column:
    return ltrim(text, lit(_WHITESPACE)) != ""
