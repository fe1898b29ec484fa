import subprocess
import sys
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from aerolag.llm import queries
from aerolag.llm.byte_dedup import ShardSearch, remove_repeated_bytes
from aerolag.llm.suffix_array import build_lcp_array, build_suffix_array
from aerolag.llm.word_dedup import remove_repeated_words
from aerolag.sources.inputs import read_input
from tests.llm.corpora import make_edge_case_corpus, table, split_words


def brute_force_substring_dedup(documents, width):
    """Yield (doc_id, length, removed spans, remaining symbols) for each document of bytes or words."""
    min_doc_id_by_ngram = {}
    for doc_id, symbols in sorted(
        document for document in documents if document[0] is not None
    ):
        for start in range(len(symbols) - width + 1):
            min_doc_id_by_ngram.setdefault(symbols[start : start + width], doc_id)
    for doc_id, symbols in documents:
        removal_mask = [False] * len(symbols)
        for start in range(len(symbols) - width + 1):
            if (
                doc_id is not None
                and min_doc_id_by_ngram[symbols[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = [True] * width
        runs = [
            list(run)
            for removed, run in groupby(range(len(symbols)), removal_mask.__getitem__)
            if removed
        ]
        remaining = [
            symbol for symbol, removed in zip(symbols, removal_mask) if not removed
        ]
        yield doc_id, len(symbols), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), remaining


def expected_bytes(rows, width):
    documents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return Counter(
        (*metadata, bytes(remaining))
        for *metadata, remaining in brute_force_substring_dedup(documents, width)
    )


def expected_words(rows, width):
    documents = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    return Counter(
        (*metadata, " ".join(remaining))
        for *metadata, remaining in brute_force_substring_dedup(documents, width)
    )


def results(df):
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), remaining)
        for doc_id, size, spans, remaining in df.collect()
    )


def make_repetitive_texts(alphabet, separator):
    """Generate texts from a small alphabet so that repeated substrings frequently overlap and branch."""
    rng = np.random.default_rng(5)
    return [
        (doc_id, separator.join(rng.choice(alphabet, rng.integers(60))))
        for doc_id in range(150)
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=150).map(bytes),
    st.integers(1, 4),
    st.integers(1, 60),
)
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats, limit):
    text = pattern * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    prefixes = [text[start : start + limit] for start in suffix_array]
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected


@pytest.mark.parametrize("shard_bytes", [2**18, 600])
def test_byte_dedup_matches_brute_force_on_edge_cases(spark, shard_bytes):
    rows = [
        row
        for row in make_edge_case_corpus()
        if shard_bytes > 600 or len(row[1] or "") < 10_000
    ]
    assert results(
        remove_repeated_bytes(table(spark, rows), 50, shard_bytes)
    ) == expected_bytes(rows, 50)


@pytest.mark.parametrize("width", [1, 11])
def test_byte_dedup_finds_duplicates_across_small_shards(spark, width):
    rows = make_repetitive_texts(["a", "\0"], "")
    assert results(
        remove_repeated_bytes(table(spark, rows), width, shard_bytes=40)
    ) == expected_bytes(rows, width)


def test_word_dedup_matches_brute_force_on_edge_cases(spark, as_if_huge):
    rows = make_edge_case_corpus()
    assert results(remove_repeated_words(table(spark, rows))) == expected_words(
        rows, 13
    )


@pytest.mark.parametrize("width", [1, 10])
def test_word_dedup_handles_graph_with_branches_and_cycles(spark, width):
    rows = make_repetitive_texts(["a", "averyverylongword"], " ")
    assert results(remove_repeated_words(table(spark, rows), width)) == expected_words(
        rows, width
    )


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_table_and_null_text(spark, operator):
    assert operator(table(spark, [])).count() == 0
    assert [
        tuple(row[:3]) for row in operator(table(spark, [(1, None)])).collect()
    ] == [(1, 0, [])]


def test_tasks_unpickle_without_library_installed():
    script = "import pickle, sys; sys.modules['aerolag'] = None; pickle.load(sys.stdin.buffer)"
    pickled_task = cloudpickle.dumps(ShardSearch(50, 1_000, 4).search_shards)
    subprocess.run([sys.executable, "-c", script], input=pickled_task, check=True)


def test_documents_table_digests_match_brute_force(spark, small_dir):
    rows = read_input(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert set(queries.repeated_bytes_removed(spark, small_dir).collect()) == {
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in expected_bytes(rows, 50)
    }
    assert set(queries.repeated_words_removed(spark, small_dir).collect()) == {
        (
            doc_id,
            size,
            size - len(split_words(remaining)),
            sha256(remaining.encode()).hexdigest(),
        )
        for doc_id, size, _, remaining in expected_words(rows, 13)
    }
