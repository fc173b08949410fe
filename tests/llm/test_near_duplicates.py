"""Test that MinHash estimates weighted Jaccard similarity without bias and clusters match an all-pairs comparison."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from layerload.llm import set_links
from layerload.llm.bag_minhash import build_shingle_bags, compute_signatures
from layerload.llm.components import connected_components
from layerload.llm.frames import scratch_tables
from layerload.llm.near_duplicates import NearDuplicateDetector
from layerload.llm.queries import group_near_duplicates
from layerload.llm.tasks import lengths_to_offsets
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
    split_words,
)


def count_shingles(text: str, width: int = 5) -> Counter:
    tokens = split_words(text.lower())
    return Counter(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def multiset_jaccard_similarity(left: Counter, right: Counter) -> float:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap)


def reference_duplicate_pairs(rows) -> list[tuple]:
    bags = [
        (doc_id, count_shingles(text), len(split_words(text))) for doc_id, text in rows
    ]
    candidate_pairs = (
        (a, b)
        for a, b in itertools.combinations(bags, 2)
        if min(a[2], b[2]) >= 0.8 * max(a[2], b[2])
    )
    return [
        (a[0], b[0])
        for a, b in candidate_pairs
        if multiset_jaccard_similarity(a[1], b[1]) >= 0.8
    ]


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return {node: min(members) for node, members in components.items()}


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.random()}"
    return " ".join(tokens)


def generate_near_duplicate_texts() -> list[str]:
    """Generate variants above and below the threshold, a chain of small edits, and texts sharing only a passage."""
    rng = random.Random(1)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 100)
    chain = itertools.accumulate(
        range(25),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=generate_text(rng, 120),
    )
    overlapping_texts = [
        f"{passage} {generate_text(rng, rng.randint(8, 60))}" for _ in range(80)
    ]
    return [
        *(apply_random_edits(rng, base, n % 6) for n in range(120)),
        *chain,
        *overlapping_texts,
        *(generate_text(rng, 80) for _ in range(20)),
    ]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("a b c", "b c d"),
        ("a", "a a a"),
        ("a " * 5 + "b " * 11, "a " * 7 + "b " * 9 + "c"),
        ("a " * 3000, "a " * 2100 + "b"),
    ],
)
def test_signature_match_rate_estimates_multiset_jaccard_similarity(one, other):
    num_hashes = 8192
    expected = multiset_jaccard_similarity(
        count_shingles(one, 1), count_shingles(other, 1)
    )
    first, second = compute_signatures(
        build_shingle_bags(pa.array([one, other]), 1), num_hashes
    )
    assert np.mean(first == second) == pytest.approx(
        expected, abs=4 * math.sqrt(expected * (1 - expected) / num_hashes)
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + generate_near_duplicate_texts()[
        ::9
    ]
    unbatched_signatures = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 125)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(build_shingle_bags(pa.array(texts), 5), 125),
        unbatched_signatures,
    )


def test_finds_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(-1000, 1000), 300)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:200]),
        (nodes[1], nodes[0]),
    ]
    with scratch_tables(spark) as store:
        components_df = connected_components(
            spark.createDataFrame(pa.table(list(zip(*edges, strict=True)), ["a", "b"])),
            store,
        )
        assert collect_sorted_rows(components_df) == sorted(
            pair
            for pair in reference_connected_components(nodes, edges).items()
            if pair[0] != pair[1]
        )


def test_clusters_match_all_pairs_comparison(spark, no_broadcast):
    texts = generate_near_duplicate_texts()
    rows = list(
        zip(random.Random(3).sample(range(10_000), len(texts)), texts, strict=True)
    )
    expected = reference_connected_components(
        dict(rows), reference_duplicate_pairs(rows)
    )
    assert (
        dict(
            collect_sorted_rows(NearDuplicateDetector().classes(documents(spark, rows)))
        )
        == expected
    )


@pytest.mark.parametrize(
    "pairs_per_holder", [0, 8, 1000], ids=["tiles", "both", "pairs"]
)
def test_pairwise_and_tiled_comparisons_produce_reference_clusters(
    spark, monkeypatch, pairs_per_holder
):
    monkeypatch.setattr(set_links, "_PAIRS_PER_HOLDER", pairs_per_holder)
    monkeypatch.setattr(set_links, "_BLOCK_TOKENS", 16_000)
    texts = generate_near_duplicate_texts()
    bags = build_shingle_bags(pa.array(texts), 5)
    bag_ids = range(len(texts))
    edges = reference_duplicate_pairs(enumerate(texts))
    labels = reference_connected_components(bag_ids, edges[:40])
    tokens = pa.ListArray.from_arrays(lengths_to_offsets(bags.sizes), bags.tokens())
    bags_df = spark.createDataFrame(
        pa.table(
            {"bag": bag_ids, "label": [labels[n] for n in bag_ids], "tokens": tokens}
        )
    )
    with scratch_tables(spark) as store:
        new_edges = set_links.find_cross_cluster_links(
            bags_df, 0.8 - 1e-12, store
        ).collect()
    assert reference_connected_components(
        bag_ids, edges[:40] + new_edges
    ) == reference_connected_components(bag_ids, edges)


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    base_words = words(rng, 104)
    long_text = generate_text(rng, 100_000)
    singletons = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, ""),
        (None, "a"),
        (None, "a"),
        (22, " ".join(base_words[:83] + ["x"] * 9)),
    ]
    singletons += [(23, "la " * 50), (24, "la " * 100)]
    representatives = [
        (30, " ".join(base_words)),
        (32, "Two words"),
        (34, long_text),
        (36, "came twice"),
    ]
    duplicates = {
        (31, " ".join(base_words[20:])): 30,
        (33, "two\nWORDS "): 32,
        (35, apply_random_edits(rng, long_text, 99)): 34,
        representatives[-1]: 36,
    }
    docs_df = add_conflicting_columns(
        documents(spark, [*singletons, *representatives, *duplicates])
    )
    expected = [(n, n) for n, _ in singletons + representatives] + [
        (n, cluster_id) for (n, _), cluster_id in duplicates.items()
    ]
    assert collect_sorted_rows(NearDuplicateDetector().classes(docs_df)) == sort_rows(
        expected
    )
    assert collect_sorted_rows(
        NearDuplicateDetector().keep_one(docs_df)
    ) == collect_sorted_rows(
        add_conflicting_columns(documents(spark, singletons + representatives))
    )
    assert NearDuplicateDetector().keep_one(documents(spark, [])).collect() == []


def test_keeps_one_row_per_cluster_with_duplicate_ids(spark):
    rng = random.Random(5)
    first, second, third = (generate_text(rng, 200) for _ in range(3))
    retained_rows = [(1, first), (2, second, "aa"), (2, None), (2, "")]
    duplicate_rows = [
        (2, apply_random_edits(rng, first, 1)),
        (2, second, "bb"),
        (2, None),
        (4, third),
        (4, third),
    ]
    tied_rows = [(3, third), (3, third.upper()), (3, apply_random_edits(rng, third, 1))]
    rows = [*retained_rows, *duplicate_rows, *tied_rows]
    *actual_rows, representative = collect_sorted_rows(
        NearDuplicateDetector().keep_one(
            add_conflicting_columns(documents(spark, rows))
        )
    )
    assert (
        actual_rows
        == collect_sorted_rows(add_conflicting_columns(documents(spark, retained_rows)))
        and representative[:2] in tied_rows
    )
    assert collect_sorted_rows(
        NearDuplicateDetector().keep_one(
            add_conflicting_columns(documents(spark, rows[::-1], 5))
        )
    ) == [*actual_rows, representative]


def test_group_near_duplicates_matches_reference_on_sample_data(
    spark, larger_sample_dir, sample_documents
):
    texts = {doc_id: document["text"] for doc_id, document in sample_documents.items()}
    expected = reference_connected_components(
        texts, reference_duplicate_pairs(texts.items())
    )
    assert collect_sorted_rows(
        group_near_duplicates(spark, larger_sample_dir)
    ) == sorted((n, c, n == c) for n, c in expected.items())
