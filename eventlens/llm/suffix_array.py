"""Distributed suffix array and longest common prefix (LCP) construction, with repeated substring detection.

The input is a table of sequences with one row per element: its ``position``, its non-negative ``symbol``, and the
``start`` and ``stop`` of its sequence's contiguous position range. Suffixes do not cross sequence boundaries.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    zip_with,
)

from eventlens.sources.folders import MaterializeFn

# Number of ranks per initial suffix array block, and number of blocks merged into one at each subsequent level.
BLOCK_RANKS = 2**15
FAN_IN = 2**10

# monotonically_increasing_id stores the partition id above this many low-order bits.
_ROW_BITS = 33


def build_suffix_array(sequences: DataFrame, store: MaterializeFn) -> DataFrame:
    """Return each suffix's ``position``, zero-based ``rank`` and ``lcp`` with the suffix at the previous rank.

    Ties between equal suffixes are broken by position.
    """
    sorted_suffixes = _run_prefix_doubling(sequences, store).orderBy("path", "position")
    return store(_with_lcp(_with_rank(sorted_suffixes, store), sequences, store))


def _run_prefix_doubling(sequences: DataFrame, store: MaterializeFn) -> DataFrame:
    """Compute a lexicographic sort key, ``path``, for each suffix by prefix doubling.

    ``name`` ranks a suffix's first ``prefix_length`` symbols. Pairing it with the name ``prefix_length`` positions
    ahead ranks a prefix twice as long, and that second name is appended to ``path``. Only distinct pairs are sorted,
    so frequent prefixes do not skew the sort. A sequence is excluded from later rounds once its suffixes are covered.
    """
    sequence_window = Window.partitionBy("start").orderBy("position")
    length = col("stop") - col("start")
    remaining = col("stop") - col("position")
    max_length = sequences.agg(F.max(length)).first()[0] or 0
    suffixes = sequences.withColumns(
        {"before": lag("symbol").over(sequence_window), "path": array("symbol")}
    )
    suffixes = suffixes.withColumnRenamed("symbol", "name")
    finished = []
    prefix_length = 1
    while True:
        paired = suffixes.withColumn(
            "next", lead("name", prefix_length, -1).over(sequence_window)
        )
        next_path = when(
            remaining > prefix_length, array_append("path", col("next"))
        ).otherwise(col("path"))
        paired = store(paired.withColumn("path", next_path))
        prefix_length *= 2
        finished.append(paired.where(length <= prefix_length).drop("name", "next"))
        if prefix_length >= max_length:
            return reduce(DataFrame.unionByName, finished)
        active = paired.where(length > prefix_length)
        distinct_pairs = (
            active.select("name", "next").distinct().orderBy("name", "next")
        )
        reranked = active.join(
            distinct_pairs.withColumn("doubled", monotonically_increasing_id()),
            ["name", "next"],
        )
        suffixes = reranked.drop("name", "next").withColumnRenamed("doubled", "name")


def _with_rank(sorted_suffixes: DataFrame, store: MaterializeFn) -> DataFrame:
    """Add a zero-based global ``rank`` to sorted rows. Only one row per partition is collected and broadcast."""
    indexed = store(sorted_suffixes.withColumn("slot", monotonically_increasing_id()))
    indexed = indexed.withColumn("part", shiftright("slot", _ROW_BITS))
    counts = indexed.groupBy("part").count()
    offsets = counts.select(
        "part",
        (F.sum("count").over(Window.orderBy("part")) - col("count")).alias("base"),
    )
    ranked = indexed.join(broadcast(offsets), "part").withColumn(
        "rank", col("base") + col("slot") % 2**_ROW_BITS
    )
    return ranked.drop("slot", "part", "base")


def _with_lcp(
    ranked: DataFrame, sequences: DataFrame, store: MaterializeFn
) -> DataFrame:
    """Compute ``lcp`` with the permuted LCP method (Kärkkäinen, Manzini and Puglisi, 2009).

    The paths of two adjacent suffixes bound their LCP between two powers of two. Symbols in that range are compared
    only for irreducible pairs, whose preceding symbols differ. For all other pairs, the LCP equals the LCP at the
    previous position minus one.
    """
    suffixes = ranked.withColumn("remaining", col("stop") - col("position"))
    previous = struct("position", "path", "before", "remaining").alias("previous")
    pairs = suffixes.join(
        suffixes.select((col("rank") + 1).alias("rank"), previous), "rank", "left"
    )
    first_mismatch = array_position(
        zip_with("path", "previous.path", lambda x, y: x.eqNullSafe(y)), False
    )
    prefix_length = F.pow(2, coalesce(first_mismatch, lit(1)) - 1).cast("bigint")
    pairs = pairs.withColumns(
        {
            "at_least": when(first_mismatch == 0, col("remaining")).otherwise(
                shiftright(prefix_length, 1)
            ),
            "at_most": least(
                prefix_length - 1, col("remaining"), col("previous.remaining")
            ),
        }
    )
    # The pairs are read twice. Materialize them without the paths to avoid shuffling the paths again.
    pairs = store(
        pairs.drop("path", "stop", "remaining").withColumn(
            "previous", col("previous").dropFields("path")
        )
    )
    irreducible = pairs.where(
        "at_least < at_most AND (before = previous.before) IS NOT TRUE"
    )
    probes = irreducible.selectExpr(
        "*", "explode(sequence(at_least, at_most - 1)) AS step"
    )
    probes = probes.selectExpr(
        "position",
        "at_most",
        "step",
        "position + step AS a",
        "previous.position + step AS b",
    )
    for join_key in ("a", "b"):
        probes = probes.join(
            sequences.selectExpr(
                f"position AS {join_key}", f"symbol AS symbol_{join_key}"
            ),
            join_key,
        )
    exact_lcps = probes.groupBy("position").agg(
        expr("min(IF(symbol_a = symbol_b, at_most, step)) AS exactly")
    )
    lcp_bounds = pairs.select("rank", "position", "start", "at_least").join(
        exact_lcps, "position", "left"
    )
    max_match_end = F.max(col("position") + coalesce("exactly", "at_least"))
    lcp = max_match_end.over(Window.partitionBy("start").orderBy("position")) - col(
        "position"
    )
    return lcp_bounds.select("rank", "position", lcp.alias("lcp"))


def find_longest_repeats(suffixes: DataFrame, store: MaterializeFn) -> DataFrame:
    """Return the ``length`` of the longest previous factor at each ``position`` that has one.

    The longest previous factor is the longest substring starting at a position that also starts at an earlier one.
    Suffixes sharing a prefix form an LCP interval, in which all but the earliest are repeats of that prefix. Each
    block of ranks resolves its intervals independently. Only the earliest suffix of each interval that crosses a
    block boundary is passed to a larger block at the next level, so no interval has to be collected in full.
    """
    n_suffixes = suffixes.count()
    width = BLOCK_RANKS
    resolved = []
    while True:
        block_results = store(
            _resolve_blocks(suffixes, width, is_all=width >= n_suffixes)
        )
        resolved.append(
            block_results.where("settled AND lcp > 0").select(
                "position", col("lcp").alias("length")
            )
        )
        if width >= n_suffixes:
            return reduce(DataFrame.unionByName, resolved)
        suffixes = block_results.where("NOT settled")
        width = width * FAN_IN


def _resolve_blocks(suffixes: DataFrame, width: int, is_all: bool) -> DataFrame:
    blocks = suffixes.withColumn("block", expr(f"rank DIV {width}")).groupBy("block")
    schema = "rank BIGINT, position BIGINT, lcp BIGINT, settled BOOLEAN"
    return blocks.applyInArrow(lambda block: _resolve_intervals(block, is_all), schema)


def _resolve_intervals(block: pa.Table, is_all: bool) -> pa.Table:
    """Resolve each suffix whose best-matching neighbour has an earlier position.

    No suffix further away in rank can have a longer match. A resolved suffix is popped from the stack with that match
    length as its ``lcp``, making its two neighbours adjacent. The LCPs of unresolved suffixes decrease and then
    increase, so at most two remain for each length.
    """
    rows = list(
        zip(
            *block.sort_by("rank")
            .select(["rank", "position", "lcp"])
            .to_pydict()
            .values()
        )
    )
    # If the block covers the whole array, sentinels at both ends (position -1, LCP 0) close all open intervals.
    sentinels = [(-1, -1, 0)] if is_all else []
    resolved, stack = [], []
    for rank, position, lcp in sentinels + rows + sentinels:
        while stack:
            top_rank, top_position, top_lcp = stack[-1]
            next_is_earlier = lcp >= top_lcp and position < top_position
            previous_is_earlier = (
                top_lcp >= lcp and len(stack) > 1 and stack[-2][1] < top_position
            )
            if not (next_is_earlier or previous_is_earlier):
                break
            stack.pop()
            resolved.append((top_rank, top_position, max(lcp, top_lcp), True))
            lcp = min(lcp, top_lcp)
        stack.append((rank, position, lcp))
    columns = zip(*resolved, *((*row, False) for row in stack))
    return pa.table(list(map(list, columns)), ["rank", "position", "lcp", "settled"])
