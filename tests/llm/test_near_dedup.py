import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolag.llm import near_dedup
from aerolag.llm.alignment import banded_edit_distance, is_within_edit_distance
from aerolag.llm.components import find_connected_components
from aerolag.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from aerolag.llm.order_minhash import Shingles
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_corpus,
    random_text,
    table,
    split_words,
)


def edit_distance(left, right):
    indices = np.arange(len(right) + 1)
    row = indices
    for symbol in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (np.array(right) != symbol))
        )
        row = np.minimum.accumulate(row - indices) + indices
    return int(row[-1])


def shingles_of(text):
    words = [word.lower() for word in split_words(text)]
    return [
        hash(tuple(words[start : start + 5])) for start in range(max(len(words) - 4, 1))
    ]


def connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for left, right in edges:
        new_root, old_root = sorted((roots[left], roots[right]))
        roots = {
            node: new_root if root == old_root else root for node, root in roots.items()
        }
    return roots


def find_similar_pairs(texts):
    for (left_id, left), (right_id, right) in combinations(
        enumerate(map(shingles_of, texts)), 2
    ):
        max_length = max(len(left), len(right))
        if (
            2 * (Counter(left) & Counter(right)).total() > max_length
            and 5 * edit_distance(left, right) <= max_length
        ):
            yield left_id, right_id


@pytest.fixture(scope="module")
def borderline():
    """Variants near the similarity threshold, an edit chain, and duplicates among texts that share a long passage."""
    passage = random_text(2, 70)
    chain = [random_text(3, 100)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 3, 500 + step))
    overlapping = [f"{passage} {random_text(100 + i, 15 + i % 30)}" for i in range(50)]
    variants = [
        apply_random_edits(random_text(1, 100), i % 8 + 1, i) for i in range(70)
    ]
    texts = (
        variants
        + chain
        + overlapping
        + [apply_random_edits(text, 2, 900) for text in overlapping[::4]]
        + variants[:5]
    )
    random.Random(0).shuffle(texts)
    return texts


symbols = st.lists(st.integers(0, 2), max_size=25)


@settings(deadline=None, max_examples=400)
@given(symbols, symbols, st.integers(0, 25), st.integers(1, 9))
def test_banded_edit_distance_is_exact_within_limit(left, right, limit, block_size):
    distance = edit_distance(left, right)
    banded = banded_edit_distance(left, right, limit, block_size)
    assert banded == distance if distance <= limit else banded >= distance
    assert is_within_edit_distance(np.array(left), np.array(right), limit) == (
        distance <= limit
    )


def test_long_sequences_align_far_from_the_diagonal():
    original = np.arange(20_000)
    shifted = np.arange(1_500, 21_500)
    assert is_within_edit_distance(
        original, shifted, 3_000
    ) and not is_within_edit_distance(original, shifted, 2_999)


def test_sketches_are_sensitive_to_order_and_repetition():
    first = random_text(1, 300)
    second = random_text(2, 300)
    texts = [
        f"{first} {second}",
        f"{first}\n{second}".replace("a", "A"),
        f"{second} {first}",
        f"{first} {second} " * 4,
    ]
    original, reformatted, swapped, repeated = Shingles(pa.array(texts), 5).sketches(
        400, 3
    )
    unbatched = Shingles(pa.array(texts[3:]), 5).sketches(400, 3)[0]
    assert (original == reformatted).all()
    assert (original == swapped).mean() == pytest.approx(0.25, abs=0.08)
    assert (original == repeated).mean() < 0.06
    assert (unbatched == repeated).all()


def test_connected_components_of_long_path_and_large_star(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 600)),
        (700, 700),
        (801, 800),
        (801, 800),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "left long, right long")
        ).collect()
    )
    assert roots == {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(301, 600), 999], 300),
        801: 800,
    }


def test_clusters_match_brute_force(spark, borderline, as_if_huge):
    clusters = cluster_near_duplicates(
        table(spark, list(enumerate(borderline)))
    ).collect()
    expected = connected_components(
        range(len(borderline)), find_similar_pairs(borderline)
    )
    sizes = Counter(expected.values())
    assert set(clusters) == {
        (doc_id, root, sizes[root]) for doc_id, root in expected.items()
    }


def test_no_matches_are_missed_in_large_buckets(spark, borderline):
    coarse_config = SimilarityConfig(sketches=1, sketch_length=1)
    buckets = Shingles(pa.array(borderline), 5).sketches(1, 1)[:, 0]
    edges = [
        (left, right)
        for left, right in find_similar_pairs(borderline)
        if buckets[left] == buckets[right]
    ]
    clusters = cluster_near_duplicates(
        table(spark, list(enumerate(borderline))), coarse_config
    ).select("doc_id", "class_id")
    assert dict(clusters.collect()) == connected_components(
        range(len(borderline)), edges
    )


@pytest.fixture
def alignments(monkeypatch):
    """Record the number of candidate pairs aligned in each pass."""
    counts, original_aligned = [], near_dedup._aligned

    def aligned_spy(pairs, nodes, similarity):
        counts.append(pairs.count())
        return original_aligned(pairs, nodes, similarity)

    monkeypatch.setattr(near_dedup, "_aligned", aligned_spy)
    return counts


def test_cluster_without_single_hub_avoids_all_pairs_comparison(spark, alignments):
    words = random_text(5, 400).split()
    excerpts = [" ".join([*words[i % 60 :][:100], f"note{i}"]) for i in range(600)]
    clusters = cluster_near_duplicates(
        table(spark, list(enumerate(excerpts)))
    ).collect()
    assert set(clusters) == {(doc_id, 0, 600) for doc_id in range(600)}
    assert sum(alignments[1:]) < len(excerpts)


def test_cluster_merge_avoids_all_pairs_comparison_and_keeps_isolated_pairs(
    spark, alignments
):
    large_clusters = [
        (node, node // 150 * 150, random_text(6, 50)) for node in range(300)
    ]
    singletons = [
        (node, node, random_text(7 + node // 2, 50)) for node in range(300, 320)
    ]
    rows = [
        (node, cluster_id, 47, [1], f"{text} note{node}")
        for node, cluster_id, text in large_clusters + singletons
    ]
    candidates = spark.createDataFrame(
        rows, "node long, team long, length long, sketch array<long>, text string"
    )
    initial_roots = candidates.filter("node != team").selectExpr("node", "team AS root")
    roots = dict(
        near_dedup._merge_clusters(
            initial_roots, candidates, SimilarityConfig()
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | {
        node: node - 1 for node in range(301, 320, 2)
    }
    assert sum(alignments) < 150 * 150 / 10


def test_keeps_one_unchanged_row_per_cluster_for_edge_cases(spark):
    docs = table(
        spark,
        [row for row in make_edge_case_corpus() if not 100 <= (row[0] or 0) < 300]
        + [(None, random_text(77, 9))] * 2,
    )
    deduplicated = drop_near_duplicates(docs)
    rows = deduplicated.collect()
    assert deduplicated.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert Counter(row.doc_id for row in rows) == Counter(
        [-(2**62), 1, 4, 7, 9, 9, 10, 11, 12, 13, 14, 15, None]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, [])).count() == 0
