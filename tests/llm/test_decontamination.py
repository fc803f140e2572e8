import hashlib
import random
import re
from collections import defaultdict

import pytest

from eventlens.llm.decontamination import drop_contaminated, find_contamination
from eventlens.llm.positional_index import build_postings, search
from eventlens.llm.queries import benchmark_contamination
from eventlens.llm.tables import read_corpus_table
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

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def reference_tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_match_end(
    tokens: list[str], terms: list[str], start: int, slop: int
) -> int | None:
    """Return the exclusive end of an in-order match at ``start`` skipping at most ``slop`` tokens, or None."""
    if tokens[start] != terms[0]:
        return None
    end = start
    for term in terms:
        if term not in tokens[end : start + len(terms) + slop]:
            return None
        end = tokens.index(term, end) + 1
    return end


def test_contamination_matches_sliding_window_scan_on_sample_data(spark, tables):
    items_by_ngram = defaultdict(set)
    for item_id, text in read_corpus_table(spark, tables, "benchmark").collect():
        terms = reference_tokenize(text)
        for start in range(max(len(terms) - 9, 1)):
            items_by_ngram[terms[start : start + 10]].add(str(item_id))
    expected = []
    for doc_id, text in collect_id_text_pairs(
        read_corpus_table(spark, tables, "documents")
    ):
        tokens = reference_tokenize(text)
        match_starts = [
            start
            for start in range(len(tokens))
            if tokens[start : start + 10] in items_by_ngram
        ]
        item_ids = sorted(
            {
                item
                for start in match_starts
                for item in items_by_ngram[tokens[start : start + 10]]
            }
        )
        n_hit = len({start + offset for start in match_starts for offset in range(10)})
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((doc_id, len(tokens), n_hit, len(item_ids), digest, n_hit > 0))
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, tables).collect(), expected)


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_reference_for_frequent_terms_across_segments_and_blocks(
    spark, store, slop
):
    rng = random.Random(slop)
    tokenized_docs = [
        rng.choices("abcde", (9, 4, 2, 1, 0.2), k=rng.randint(0, 25)) for _ in range(60)
    ]
    phrases = list(
        enumerate(rng.choices("abcdef", k=rng.randint(0, 4)) for _ in range(50))
    )
    index = store(
        build_postings(
            make_documents(spark, list(map(" ".join, tokenized_docs))),
            segment_bytes=200,
        )
    )
    matches = search(
        index,
        make_df(spark, phrases, "item_id BIGINT, terms ARRAY<STRING>"),
        slop,
        block_words=60,
    )
    expected = [
        (doc_id, item_id, start, end)
        for doc_id, tokens in enumerate(tokenized_docs)
        for item_id, terms in phrases
        for start in range(len(tokens))
        if terms and (end := reference_match_end(tokens, terms, start, slop))
    ]
    assert_same_rows(
        matches.select("doc.doc_id", "item_id", "start", "end").collect(), expected
    )


def test_rare_terms_are_indexed_compactly_and_searched_without_shuffle(spark, store):
    texts = [
        " ".join(f"w{doc_id}x{position}" for position in range(2_000))
        for doc_id in range(5)
    ] + ["?!"]
    index = store(build_postings(make_documents(spark, texts), segment_bytes=1))
    assert index.count() == len(texts)
    matches = search(
        index,
        make_df(
            spark, [(7, ["w3x1998", "w3x1999"])], "item_id BIGINT, terms ARRAY<STRING>"
        ),
    )
    assert matches.select("doc.doc_id", "item_id", "start", "end").collect() == [
        (3, 7, 1998, 2000)
    ]
    assert "Exchange" not in matches._jdf.queryExecution().executedPlan().toString()


def test_reports_spans_for_short_items_and_proximity_matches(spark):
    docs = make_documents(
        spark, ["x RED, green-blue y z cat", "red very green blue", "red green", "blue"]
    )
    benchmark = make_df(
        spark,
        [(9, "Red green blue"), (10, "cat"), (None, "y"), (11, None), (12, "?!")],
        BENCHMARK_SCHEMA,
    )
    actual = {
        row.doc_id: row for row in find_contamination(docs, benchmark, slop=1).collect()
    }
    assert tuple(actual[0]) == (0, 7, 5, [9, 10], [(1, 5), (6, 7)])
    assert tuple(actual[1]) == (1, 4, 4, [9], [(0, 4)])
    assert tuple(actual[2]) == (2, 2, 0, [], [])


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    leaked_items = [
        (1, make_sentence("second under an id/2")),
        (1, make_sentence("long/2999")),
        (1, make_sentence("long/2999")),
    ]
    clean_docs = drop_contaminated(docs, make_df(spark, leaked_items, BENCHMARK_SCHEMA))
    assert clean_docs.dtypes == docs.dtypes
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if row[0] != 10 and row[1] != make_prose("second under an id")
    ]
    assert_same_rows(collect_id_text_pairs(clean_docs), expected)


def test_handles_empty_input(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_df(spark, [(1, "word")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert find_contamination(
        make_documents(spark, ["a b"]), make_df(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(0, 2, 0, [], [])]
