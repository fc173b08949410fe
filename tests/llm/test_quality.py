"""Tests for exact text statistics and the risk guarantee of certified cutoffs. Low-quality texts are synthetic."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from layerload.llm.quality import QualityFilter, compute_text_statistics
from layerload.llm.queries import assess_quality
from layerload.llm.risk_control import binomial_cdf, select_certified_cutoffs
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_counts(text: str | None) -> tuple:
    doc_words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def create_labels_df(spark, rows):
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "quality": quality} for doc_id, quality in rows],
        pa.schema({"doc_id": "i8", "quality": "i4"}),
    )
    return spark.createDataFrame(table)


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    fragments = [*" " * 6, *"aaab\n\n\r\t\x0b\x85\xa0 #<🎬", "a b a "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)),
    ]
    texts += [" ".join(words(rng, 100_000, "abc")), "same " * 100_000]
    stats_df = compute_text_statistics(
        documents(spark, enumerate(texts)), "text", {"doc_id": F.col("doc_id")}
    )
    assert collect_sorted_rows(stats_df.select("doc_id", *COUNT_COLUMNS)) == [
        (n, *reference_quality_counts(text)) for n, text in enumerate(texts)
    ]


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases = [(0, 1), (0, 59), (3, 200), (7, 7), (930, 20_000)]
    probability = Fraction(1, 20)
    cases_df = spark.createDataFrame(
        pa.table(list(zip(*cases, strict=True)), names=["k", "n"])
    )
    for k, n, actual in cases_df.select(
        "k", "n", binomial_cdf(F.col("k"), F.col("n"), float(probability))
    ).collect():
        expected = Fraction(
            sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_risk_bound_holds_per_stratum_when_tighter_cutoff_would_filter_more(spark):
    rng = np.random.default_rng(2)
    num_strata = 40
    rows_per_stratum = 1000
    is_clean = np.arange(num_strata * rows_per_stratum) % 2 == 0
    severity = np.where(
        is_clean, rng.random(len(is_clean)), 0.5 + rng.random(len(is_clean)) / 2
    )
    holdout = pa.table(
        {
            "stratum": np.arange(len(is_clean)) // rows_per_stratum,
            "severity": severity,
            "clean": is_clean,
        }
    )
    candidates = np.linspace(0.5, 1, 51)
    cutoffs = select_certified_cutoffs(
        spark.createDataFrame(holdout), candidates, 0.1, 0.95, pool_sparse=False
    ).collect()
    assert len(cutoffs) == num_strata
    # Severity is uniform for clean documents, so the true false-rejection rate is 1 - cutoff.
    assert all(
        0.02 < 1 - row.cutoff <= 0.1 and row.p_value <= 0.05 / num_strata
        for row in cutoffs
    )


@pytest.mark.parametrize("pool_sparse", [True, False])
def test_stratum_cutoff_depends_on_available_labels(spark, pool_sparse):
    rng, rows, labels = random.Random(3), [], []
    for lang, doc_count, symbol_count in (
        ("prose", 150, 0),
        ("code", 150, 30),
        ("rare", 60, 0),
        (None, 60, 0),
        ("unlabelled", 5, 0),
    ):
        for i in range(doc_count):
            is_low_quality = i % 10 == 0
            rows.append(
                (
                    len(rows),
                    generate_text(rng, 60) + "#" * (symbol_count + 30 * is_low_quality),
                    lang,
                )
            )
            labels.append(
                (rows[-1][0], None if lang == "unlabelled" else int(not is_low_quality))
            )
    result = (
        QualityFilter(pool_sparse=pool_sparse)
        .assess(documents(spark, rows), create_labels_df(spark, labels))
        .collect()
    )
    sparse_guarantee = "pool" if pool_sparse else None
    expected = {
        "prose": "stratum",
        "code": "stratum",
        "rare": sparse_guarantee,
        None: sparse_guarantee,
        "unlabelled": None,
    }
    assert {row.stratum: row.guarantee for row in result} == expected
    assert all(
        row.kept == (row.guarantee is None or labels[row.doc_id][1] == 1)
        for row in result
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    repeated_text = " ".join(words(rng, 25))
    passing = [
        (None, generate_text(rng, 50)),
        *[(50, f"{repeated_text} {generate_text(rng, 50)} {repeated_text}")] * 2,
    ]
    failing = [
        *enumerate(EDGE_CASE_TEXTS),
        (51, generate_text(rng, 49)),
        (52, f"{repeated_text} {generate_text(rng, 49)} {repeated_text}"),
    ]
    labels_df = create_labels_df(
        spark, [(None, 1), (50, 0), (50, 1), (50, None), (404, 1)]
    )
    result = QualityFilter().assess(
        add_conflicting_columns(documents(spark, passing + failing)), labels_df
    )
    expected = [(n, False, True) for n, _ in passing] + [
        (n, True, False) for n, _ in failing
    ]
    assert collect_sorted_rows(
        result.select("doc_id", "base_failed", "kept")
    ) == sort_rows(expected)
    assert (
        QualityFilter()
        .assess(documents(spark, []), create_labels_df(spark, []))
        .collect()
        == []
    )


def test_job_separates_documents_by_quality_label(
    spark, larger_sample_dir, sample_documents
):
    result = {
        row.doc_id: row for row in assess_quality(spark, larger_sample_dir).collect()
    }
    actual_counts = {
        doc_id: tuple(row[name] for name in COUNT_COLUMNS)
        for doc_id, row in result.items()
    }
    assert actual_counts == {
        doc_id: reference_quality_counts(document["text"])
        for doc_id, document in sample_documents.items()
    }
    labels = pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pylist()
    confusion_matrix = Counter(
        (row["quality"], result[row["doc_id"]].kept)
        for row in labels
        if not result[row["doc_id"]].base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
