import random
from collections import Counter
from os.path import commonprefix

import pytest

from eventlens.llm import suffix_array
from eventlens.llm.line_dedup import (
    COMMON_LINE_MIN_DOCS,
    LINES,
    SENTENCES,
    dedup_lines,
    drop_repeated_lines,
    find_repeated_runs,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    collect_id_text_pairs,
    make_edge_case_documents,
    make_prose,
    make_sentence,
    make_df,
)
from tests.usage import measure_leftover_shuffle_bytes


def reference_dedup(
    texts: list[str], min_lines: int, min_chars: int, common_docs: int | None
) -> list[str]:
    """Deduplicate by brute force, comparing each run of lines with all runs that start before it."""
    seen_runs, results = set(), []
    doc_frequency = Counter(line for text in texts for line in set(text.split("\n")))
    for text in texts:
        lines, indices_to_drop = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for first in range(len(nonblank_indices)):
            for last in range(first, len(nonblank_indices)):
                run = tuple(lines[i] for i in nonblank_indices[first : last + 1])
                is_common = common_docs is not None and all(
                    doc_frequency[line] >= common_docs for line in run
                )
                if (
                    run in seen_runs
                    and len(run) >= min_lines
                    and (is_common or sum(map(len, run)) >= min_chars)
                ):
                    indices_to_drop.update(
                        range(nonblank_indices[first], nonblank_indices[last] + 1)
                    )
                seen_runs.add(run)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in indices_to_drop)
        )
    return results


def test_suffix_array_and_longest_repeats_match_naive_sort(spark, store, monkeypatch):
    rng = random.Random(1)
    sequences = [
        rng.choices(range(3), (6, 2, 1), k=rng.randint(1, 16)) for _ in range(70)
    ]
    sequences += [sequences[0], sequences[1][2:], [0] * 16, [0, 1] * 8, [0] * 11]
    rows, suffixes = [], []
    for sequence_id, symbols in enumerate(sequences):
        start = 100 * sequence_id
        rows += [
            (start + offset, symbol, start, start + len(symbols))
            for offset, symbol in enumerate(symbols)
        ]
        suffixes += [
            (symbols[offset:], start + offset) for offset in range(len(symbols))
        ]
    suffixes.sort()

    symbols_df = make_df(
        spark, rows, "position BIGINT, symbol BIGINT, start BIGINT, stop BIGINT"
    )
    suffix_array_df = suffix_array.build_suffix_array(symbols_df, store)
    lcp_lengths = [0] + [
        len(commonprefix([prev, curr]))
        for (prev, _), (curr, _) in zip(suffixes, suffixes[1:])
    ]
    assert_same_rows(
        suffix_array_df.collect(),
        [(rank, pos, lcp_lengths[rank]) for rank, (_, pos) in enumerate(suffixes)],
    )

    # Use tiny blocks so that nearly every interval crosses a block boundary.
    monkeypatch.setattr(suffix_array, "BLOCK_RANKS", 7)
    monkeypatch.setattr(suffix_array, "FAN_IN", 10)
    longest_repeats = {
        pos: max(
            (
                len(commonprefix([suffix, other]))
                for other, other_pos in suffixes
                if other_pos < pos
            ),
            default=0,
        )
        for suffix, pos in suffixes
    }
    assert dict(
        suffix_array.find_longest_repeats(suffix_array_df, store).collect()
    ) == {pos: n for pos, n in longest_repeats.items() if n}


@pytest.mark.parametrize(
    "min_lines, min_chars, common_docs",
    [(1, 50, None), (3, 0, None), (1, 50, COMMON_LINE_MIN_DOCS), (2, 150, 55)],
)
def test_dedup_lines_matches_brute_force_reference(
    spark, min_lines, min_chars, common_docs
):
    rng = random.Random(min_lines)
    common_lines = [
        "",
        "  ",
        "}",
        "short line",
        "a line of some thirty letters",
        make_sentence("long one"),
        make_sentence("long two"),
    ]
    texts = [
        "\n".join(
            rng.choice([*common_lines, make_sentence(f"{doc_id}/{line}")])
            for line in range(rng.randint(1, 8))
        )
        for doc_id in range(120)
    ]
    expected_texts = reference_dedup(
        texts + texts[:9], min_lines, min_chars, common_docs
    )
    expected = [(doc_id, text, len(text)) for doc_id, text in enumerate(expected_texts)]
    deduped_docs = dedup_lines(
        make_documents(spark, texts + texts[:9]),
        min_lines,
        min_chars,
        common_docs=common_docs,
    )
    assert_same_rows(
        deduped_docs.select("doc_id", "text", "n_chars").collect(), expected
    )


def test_removes_short_lines_with_high_document_frequency(spark):
    # "Thanks" appears in only two documents and "}" repeats within just one, so neither is boilerplate.
    endings = ["\nThanks", "\nThanks", "\n}" * 9, ""]
    texts = [
        f"{make_sentence(doc_id)}\nShare this page{ending}"
        for doc_id, ending in enumerate(endings)
    ]
    expected = [
        texts[0],
        *(text.replace("\nShare this page", "") for text in texts[1:]),
    ]
    assert_same_rows(
        collect_id_text_pairs(dedup_lines(make_documents(spark, texts))),
        list(enumerate(expected)),
    )


def test_rewrites_text_and_drops_emptied_documents(spark):
    first_line = make_sentence(1)
    second_line = make_sentence(2)
    unique_line = make_sentence(3)
    texts = [
        f"{first_line}\nThanks\n{second_line}",
        f"{unique_line}\n\n{first_line}\n\nThanks\n\nBye",
        "Thanks",
        f"\n{second_line}\n",
    ]
    actual = (
        drop_repeated_lines(make_documents(spark, texts))
        .select("doc_id", "text", "n_chars")
        .collect()
    )
    expected = enumerate([texts[0], f"{unique_line}\n\n\nBye", "Thanks"])
    assert_same_rows(actual, [(doc_id, text, len(text)) for doc_id, text in expected])


def test_sentence_dedup_removes_duplicate_passage_within_line(spark):
    passage = " ".join(make_sentence(f"passage {i}") for i in range(5))
    quote = make_sentence("quote")
    texts = [
        f"First! {passage} {quote}",
        f"Ünï 😀? {passage} Second.",
        f"Third. {passage}\nNext line.\n",
        f"Fourth. {quote} Too short a copy to go.",
    ]
    assert_same_rows(
        collect_id_text_pairs(dedup_lines(make_documents(spark, texts))),
        list(enumerate(texts)),
    )
    deduped_docs = dedup_lines(
        make_documents(spark, texts), min_chars=150, unit=SENTENCES
    )
    expected = [texts[0], "Ünï 😀?  Second.", "Third. \nNext line.\n", texts[3]]
    assert_same_rows(collect_id_text_pairs(deduped_docs), list(enumerate(expected)))


@pytest.mark.parametrize("unit", [LINES, SENTENCES], ids=["lines", "sentences"])
def test_handles_edge_case_rows(spark, unit):
    docs = make_edge_case_documents(spark)
    deduped_docs = drop_repeated_lines(docs, unit=unit)
    assert deduped_docs.dtypes == docs.dtypes
    assert_same_rows(
        collect_id_text_pairs(deduped_docs),
        [row for row in EDGE_CASE_ROWS if row != (8, make_prose("twice"))],
    )


def test_cleans_up_intermediate_shuffle_files(spark):
    unique_texts = [
        "\n".join(f"line {line} of {doc_id}" for line in range(500))
        for doc_id in range(40)
    ]
    docs = make_documents(
        spark, [*unique_texts, make_sentence("copied"), make_sentence("copied")]
    )
    digest_bytes = 16 * 500 * 40
    assert (
        measure_leftover_shuffle_bytes(spark, lambda: find_repeated_runs(docs))
        < digest_bytes / 10
    )


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
