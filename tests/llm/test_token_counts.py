import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit

from eventlens.llm.token_counts import (
    TokenTotalsStore,
    Vocabulary,
    count_tokens,
    deltas_for_delete,
    deltas_for_insert,
    deltas_for_update,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    make_df,
)

COUNTS_SCHEMA = "source STRING, lang STRING, tokenizer STRING, n_tokens BIGINT"


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


def test_edge_case_counts_match_reference_tokenizers(spark, folder):
    names = ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")
    vocabularies = [Vocabulary.load(folder / name) for name in names]
    byte_bpe = tokenizers.Tokenizer.from_file(str(folder / names[1]))
    piece_bpe = sentencepiece.SentencePieceProcessor(model_file=str(folder / names[2]))
    expected = [
        (doc_id, vocabulary.version, len(tokenizer.encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
        for vocabulary, tokenizer in zip(vocabularies, (byte_bpe, byte_bpe, piece_bpe))
    ]
    assert_same_rows(
        count_tokens(make_edge_case_documents(spark), vocabularies)
        .drop("source", "lang")
        .collect(),
        expected,
    )
    assert count_tokens(make_documents(spark, []), vocabularies).collect() == []


def test_long_whitespace_runs_and_special_tokens_count_as_plain_text(folder):
    tiktoken_counter, hf_counter = (
        Vocabulary.load(folder / f"byte_bpe_50k.{extension}").counter()
        for extension in ("tiktoken", "json")
    )
    assert tiktoken_counter(" " * 1_500_000) == 1_500_000
    assert tiktoken_counter("<|endoftext|>") == hf_counter("<|endoftext|>") > 1


def test_vocabulary_version_depends_on_contents():
    assert (
        Vocabulary("same.json", b"one").version
        != Vocabulary("same.json", b"other").version
    )


def test_deltas_update_totals_and_commits_are_idempotent(spark, output):
    def make_counts(*rows):
        return make_df(spark, list(rows), COUNTS_SCHEMA)

    page = ("web", "en", "v1", 10)
    book = ("books", "de", "v1", 7)
    unknown = (None, None, "v2", None)
    store = TokenTotalsStore(spark, output)
    assert store.totals().collect() == []
    assert store.commit(
        "crawl/1",
        deltas_for_insert(
            make_counts(page, page, book, unknown).withColumn("n_docs", lit(99))
        ),
    )
    deltas = deltas_for_update(
        make_counts(page), make_counts(("web", "fr", "v1", 4))
    ).unionByName(deltas_for_delete(make_counts(book)))
    assert store.commit(2, deltas)
    assert not TokenTotalsStore(spark, output).commit(2, deltas)
    assert not store.commit("crawl/1", deltas_for_insert(make_counts(page)))
    assert store.commit("nothing", deltas_for_insert(make_counts()))

    assert store.batches() == ["crawl/1", "2", "nothing"]
    expected_latest = [
        ("web", "en", "v1", 1, 10),
        ("web", "fr", "v1", 1, 4),
        (None, None, "v2", 1, 0),
    ]
    assert_same_rows(store.totals().collect(), expected_latest)
    expected_initial = [
        ("web", "en", "v1", 2, 20),
        ("books", "de", "v1", 1, 7),
        (None, None, "v2", 1, 0),
    ]
    assert_same_rows(store.totals(as_of="crawl/1").collect(), expected_initial)


def test_failed_batch_is_not_committed_and_can_be_retried(spark, output):
    store = TokenTotalsStore(spark, output)
    counts = make_df(spark, [("web", "en", "v1", 5)], COUNTS_SCHEMA)
    with pytest.raises(Exception, match="never added"):
        store.commit(1, deltas_for_delete(counts))
    assert store.batches() == []
    assert store.commit(1, deltas_for_insert(counts))
    assert store.totals().collect() == [("web", "en", "v1", 1, 5)]
