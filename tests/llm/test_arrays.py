import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from eventlens.llm import arrays, html_blocks, minhash
from eventlens.llm.fitting import bounded_sample
from tests.llm.corpus import make_documents, make_sentence

TEXTS = st.lists(
    st.none() | st.text("aZ09 _.\n\t\v\x00\x1fé 😀", max_size=12), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_tokenization_matches_regex(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    for word_bytes, pattern in (
        (arrays.NOT_SPACE, rb"\S+"),
        (arrays.ALPHANUMERIC, rb"[a-z0-9\x80-\xff]+"),
    ):
        words = arrays.Words.of(sliced, word_bytes)
        actual = arrays.list_array(
            words.counts, words.vocabulary.take(words.codes)
        ).to_pylist()
        assert actual == [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 20)), st.integers(1, 15))
def test_bounded_slices_cover_input_within_budget(weights, budget):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in arrays.bounded_slices(np.array(weights, int), budget)
    ]
    assert sum(chunks, []) == weights
    assert all(sum(chunk) <= budget or len(chunk) == 1 for chunk in chunks)


def test_bounded_sample_respects_limits_and_ignores_order_and_duplicates(spark):
    texts = [make_sentence(seed).ljust(200) for seed in range(100)]

    def collect_sample(rows, max_rows, max_bytes):
        return sorted(
            bounded_sample(
                make_documents(spark, rows).select("text"), "text", max_rows, max_bytes
            ).collect()
        )

    assert len(collect_sample(texts, 10, 10**6)) == 10
    assert len(byte_limited_sample := collect_sample(texts, 50, 1_000)) == 5
    assert (
        collect_sample(texts[::-1] * 2 + ["x" * 1_001], 50, 1_000)
        == byte_limited_sample
    )


def test_worker_functions_unpickle_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(
        (minhash.shingle_sets, minhash.SimilarityConfig(), html_blocks.leaf_blocks)
    )
    script = "import pickle, sys; pickle.loads(sys.stdin.buffer.read()); assert 'eventlens' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
