"""Test that mixing meets each source's target to within one document and samples documents without bias."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from layerload.llm.mixing import SourceMixer, weights_by_name, cyclic_weights
from layerload.llm.queries import mix_sources
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
    split_words,
)


def reference_source_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[s] for s in sizes if s not in capped
        )
        targets = {
            source: remaining * weights[source] / (total_weight or 1)
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(plan: list, weights: dict | None = None) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    default_weights = dict(
        zip(
            sorted(rows_by_source, key=lambda name: (name is None, name)),
            cycle((5, 2, 1)),
            strict=False,
        )
    )
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_source_targets(
        sizes, weights or default_weights
    ).items():
        rows, rate = rows_by_source[source], target / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert {row.copies for row in rows if row.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        max_size = max(row.size * count for row, count in Counter(rows).items())
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max_size / 2 + 1e-6
        )


def test_deep_tree_meets_targets_regardless_of_partitioning(spark, no_broadcast):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["B", "B", "a", "a", "é", "￿", "🎬", None, None]
    rows = [
        (n, "w " * rng.randint(1, 30), None, rng.choice(sources)) for n in range(900)
    ] + [(-1, "w", None, "A")]
    mixer = SourceMixer(cyclic_weights((5, 2, 1)), fan_in=6)
    plan_df = mixer.plan(documents(spark, rows))
    assert_meets_targets(plan_df.collect())
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        mixer.plan(documents(spark, rows[::-1], partitions=7))
    )


def test_sampling_rate_is_independent_of_document_size(spark):
    sizes, trials = (1, 2, 3, 5, 8, 40), 1500
    rows = [
        (n * 100 + size, "w " * size, None, f"s{n}")
        for n in range(trials)
        for size in sizes
    ]
    plan_df = SourceMixer(
        cyclic_weights([1]), volume=1.3, draw_last=True, fan_in=3
    ).plan(documents(spark, rows))
    for _, mean in plan_df.groupBy("size").avg("copies").collect():
        assert mean == pytest.approx(1.3, abs=4 * math.sqrt(0.3 * 0.7 / trials))


def test_edge_case_rows_are_repeated_as_planned(spark):
    rows = [
        (n, text, None, ("a", None, "unwanted")[n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "no id", None, "a"),
        *[(90, "a b c", None, None)] * 2,
        (91, None, None, "void"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    weights = {"a": 2, None: 1, "void": 9}
    mixer = SourceMixer(weights_by_name(weights))
    plan = mixer.plan(docs_df).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert_meets_targets(plan, weights | {"unwanted": 0})
    copies = {row.doc_id: row.copies for row in plan}
    assert collect_sorted_rows(mixer.mix(docs_df)) == [
        row for row in collect_sorted_rows(docs_df) for _ in range(copies[row[0]])
    ]
    assert mixer.mix(documents(spark, [])).collect() == []


def test_counts_all_words_in_very_long_text(spark):
    (row,) = (
        SourceMixer(cyclic_weights([1]))
        .plan(documents(spark, [(1, "word\n" * 500_000)]))
        .collect()
    )
    assert (row.size, row.copies) == (500_000, 1)


def test_mix_sources_meets_targets(spark, larger_sample_dir, sample_documents):
    plan = mix_sources(spark, larger_sample_dir).collect()
    assert {row.doc_id: row.size for row in plan} == {
        n: len(split_words(d["text"])) for n, d in sample_documents.items()
    }
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_meets_targets(plan)
