"""Invertible Bloom lookup table (IBLT) sketches of paragraphs (Eppstein et al., 2011), as native column expressions.

Each paragraph digest is inserted into three cells. A cell stores a count, the XOR of its digests and the XOR of their
checksums. Subtracting two sketches cancels the shared paragraphs, regardless of text length. The difference is decoded
by peeling: a pure cell (one with a single digest) yields that digest, and removing it from its other cells creates more
pure cells, until the sketch is empty. If peeling stalls, the sketches were too small and are rebuilt with more cells.

A paragraph is a non-blank line. A text is treated as a set of paragraphs, and null as empty. All computation is per row
and runs in the JVM, so there is no shuffle, and ids, duplicates and other columns do not affect the result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    expr,
    flatten,
    from_json,
    get,
    lit,
    ltrim,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from eventlens.llm.frames import let

DEFAULT_NUM_CELLS = 36
_CELLS_PER_DIGEST = 3
_GROWTH_FACTOR = 4
_PEELING_ROUNDS = 48
_EMPTY_DIGESTS_SQL = "CAST(array() AS ARRAY<BIGINT>)"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct ``xxhash64`` digests of the text's paragraphs."""
    lines = split(coalesce(text, lit("")), "\n")
    paragraphs = F.filter(lines, lambda line: ltrim(line, lit(" \t\v\f\r")) != "")
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def build_sketch(
    digests: Column, num_cells: Column | int = DEFAULT_NUM_CELLS
) -> Column:
    """Build a sorted array of up to ``num_cells`` non-empty cells (``cell``, ``count``, ``digests``, ``checksums``)."""
    return _merge_cell_entries(_cell_entries(digests, 1, lit(num_cells)))


def to_fingerprint(sketch: Column) -> Column:
    """Serialise a sketch to JSON for storage or exchange."""
    cell_arrays = transform(
        sketch,
        lambda cell: array(
            cell["cell"], cell["count"], cell["digests"], cell["checksums"]
        ),
    )
    return to_json(cell_arrays)


def from_fingerprint(fingerprint: Column) -> Column:
    cell_arrays = from_json(fingerprint, "ARRAY<ARRAY<BIGINT>>")
    return transform(
        cell_arrays,
        lambda cell: _make_cell(
            cell[0].cast("int"), cell[1].cast("int"), cell[2], cell[3].cast("int")
        ),
    )


def diff_sketches(
    old: Column, new: Column, num_cells: Column | int = DEFAULT_NUM_CELLS
) -> Column:
    """Decode the difference between two sketches of size ``num_cells``, or return null if it is too large to decode.

    The result contains the sorted ``removed`` and ``added`` digests, the sketch size (``cells``) and ``likeness``: the
    Jaccard similarity of the two paragraph sets, which is 1 if both are empty.
    """
    num_cells = lit(num_cells)

    def diff_pair(pair: Column) -> Column:
        negated = transform(
            pair[1], lambda cell: cell.withField("count", -cell["count"])
        )
        total_digests = (
            aggregate(flatten(pair), lit(0), lambda acc, cell: acc + cell["count"])
            / _CELLS_PER_DIGEST
        )
        initial_state = _make_peeling_state(
            _merge_cell_entries(concat(pair[0], negated)),
            expr(_EMPTY_DIGESTS_SQL),
            expr(_EMPTY_DIGESTS_SQL),
            lit(True),
        )
        return aggregate(
            sequence(lit(1), lit(_PEELING_ROUNDS)),
            initial_state,
            lambda state, _: when(
                state["moving"], _peel_pure_cells(state, num_cells)
            ).otherwise(state),
            lambda state: when(
                F.size(state["rest"]) == 0,
                _summarize_diff(state, total_digests, num_cells),
            ),
        )

    return let(array(old, new), diff_pair)


def version(text: Column, num_cells: int = DEFAULT_NUM_CELLS) -> Column:
    """Build an input struct for ``reconcile``: the text's ``sketch`` and the ``digests`` needed to resize it."""
    return let(
        paragraph_digests(text),
        lambda digests: struct(
            digests.alias("digests"), build_sketch(digests, num_cells).alias("sketch")
        ),
    )


def reconcile(old: Column, new: Column, num_cells: int = DEFAULT_NUM_CELLS) -> Column:
    """Run ``diff_sketches`` on two ``version`` columns, retrying with 4x larger sketches until decoding succeeds."""
    retry_sizes = lit(
        [
            size
            for attempt in range(1, 16)
            if (size := num_cells * _GROWTH_FACTOR**attempt) < 2**31
        ]
    )

    def reconcile_pair(pair: Column) -> Column:
        def retry(size: Column) -> Column:
            return diff_sketches(
                build_sketch(pair[0]["digests"], size),
                build_sketch(pair[1]["digests"], size),
                size,
            )

        initial_diff = diff_sketches(pair[0]["sketch"], pair[1]["sketch"], num_cells)
        return aggregate(
            retry_sizes, initial_diff, lambda diff, size: coalesce(diff, retry(size))
        )

    return let(array(old, new), reconcile_pair)


def _make_cell(
    index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return struct(
        index.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checksums"),
    )


def _cell_entries(digests: Column, sign: int, num_cells: Column) -> Column:
    """Build the cell entries for each digest, one in each of three subtables so that its cells are always distinct."""
    subtable_size = (num_cells / _CELLS_PER_DIGEST).cast("int")

    def make_entry(digest: Column, subtable: int) -> Column:
        index = subtable * subtable_size + pmod(
            xxhash64(digest, lit(subtable)), subtable_size
        ).cast("int")
        return _make_cell(index, lit(sign), digest, F.hash(digest))

    subtables = range(_CELLS_PER_DIGEST)
    return flatten(
        transform(
            digests,
            lambda digest: array(
                *(make_entry(digest, subtable) for subtable in subtables)
            ),
        )
    )


def _merge_cell_entries(entries: Column) -> Column:
    """Merge entries by cell index and drop cells that cancel out. Sorting first avoids quadratic cost."""

    def add_entry(acc: Column, entry: Column) -> Column:
        xors = (acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checksums"))
        return _make_cell(acc["cell"], acc["count"] + entry["count"], *xors)

    def merge_sorted(sorted_entries: Column) -> Column:
        def aggregate_runs(bounds: Column) -> Column:
            return transform(
                F.slice(bounds, 2, F.size(bounds)),
                lambda stop, run: aggregate(
                    F.slice(sorted_entries, bounds[run] + 1, stop - bounds[run] - 1),
                    sorted_entries[stop - 1],
                    add_entry,
                ),
            )

        def is_run_boundary(index: Column) -> Column:
            return ~get(sorted_entries, index)["cell"].eqNullSafe(
                get(sorted_entries, index - 1)["cell"]
            )

        return let(
            F.filter(sequence(lit(0), F.size(sorted_entries)), is_run_boundary),
            aggregate_runs,
        )

    return F.filter(
        let(sort_array(entries), merge_sorted),
        lambda cell: (cell["count"] != 0) | (cell["digests"] != 0),
    )


def _make_peeling_state(
    remaining: Column, removed: Column, added: Column, made_progress: Column
) -> Column:
    return struct(
        remaining.alias("rest"),
        removed.alias("removed"),
        added.alias("added"),
        made_progress.alias("moving"),
    )


def _peel_pure_cells(state: Column, num_cells: Column) -> Column:
    """Run one peeling round: recover the digests in pure cells and remove them from the sketch."""

    def find_pure_digests(sign: int) -> Column:
        candidates = F.filter(state["rest"], lambda cell: cell["count"] == sign)
        return array_distinct(
            F.filter(
                candidates, lambda cell: F.hash(cell["digests"]) == cell["checksums"]
            )["digests"]
        )

    def peel_digests(pure_digests: Column) -> Column:
        removed, added = pure_digests[0], pure_digests[1]
        remaining = _merge_cell_entries(
            concat(
                state["rest"],
                _cell_entries(removed, -1, num_cells),
                _cell_entries(added, 1, num_cells),
            )
        )
        made_progress = F.size(removed) + F.size(added) > 0
        return _make_peeling_state(
            remaining,
            concat(state["removed"], removed),
            concat(state["added"], added),
            made_progress,
        )

    return let(array(find_pure_digests(1), find_pure_digests(-1)), peel_digests)


def _summarize_diff(state: Column, total_digests: Column, num_cells: Column) -> Column:
    diff_size = F.size(state["removed"]) + F.size(state["added"])
    return struct(
        sort_array(state["removed"]).alias("removed"),
        sort_array(state["added"]).alias("added"),
        num_cells.alias("cells"),
        coalesce(
            try_divide(total_digests - diff_size, total_digests + diff_size), lit(1.0)
        ).alias("likeness"),
    )
