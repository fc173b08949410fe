"""Test language identification and proportion estimation from text, using three synthetic languages."""

import random
import zlib

import numpy as np
import pytest

from layerload.llm.language import UNDETERMINED, LanguageModel, estimate_proportions
from layerload.llm.queries import identify_languages
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

ALPHABETS_BY_LANGUAGE = {"aa": "aeiklm", "bb": "aeostr", "cc": "абвгде"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (None, generate_text(rng, 2000, alphabet), lang)
        for lang, alphabet in ALPHABETS_BY_LANGUAGE.items()
        for _ in range(10)
    ]
    return LanguageModel.train(
        add_conflicting_columns(
            documents(spark, [*rows, (1, None, "dd"), (2, "123", "ee"), (3, "x", None)])
        )
    )


def identified(spark, model, texts) -> list:
    docs_df = add_conflicting_columns(documents(spark, enumerate(texts)))
    return [
        row.language
        for row in model.identify(docs_df)
        .select("doc_id", "language")
        .orderBy("doc_id")
        .collect()
    ]


def test_expectation_maximisation_finds_maximum_likelihood_proportions():
    likelihoods = np.random.default_rng(2).random((2, 71)) ** 4
    segment_counts = np.array([40, 1, 30])
    proportions, log_likelihoods = estimate_proportions(
        likelihoods, segment_counts, np.ones((2, 3), bool)
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    for doc_index, doc_likelihoods in enumerate(
        np.split(likelihoods, [40, 41], axis=1)
    ):
        grid_log_likelihoods = np.log(
            grid * doc_likelihoods[0] + (1 - grid) * doc_likelihoods[1]
        ).sum(axis=1)
        assert proportions[0, doc_index] == pytest.approx(
            grid[grid_log_likelihoods.argmax(), 0], abs=0.01
        )
        assert log_likelihoods[doc_index] == pytest.approx(
            grid_log_likelihoods.max(), abs=0.01
        )


def test_recovers_mixtures_without_spurious_languages(spark, model):
    rng = random.Random(3)
    mixes = [
        {"aa": 300},
        {"bb": 5},
        {"bb": 300, "aa": 100},
        {"cc": 300, "aa": 300, "bb": 90},
        {"bb": 70_000, "aa": 30_000},
    ]
    parts = [
        {
            lang: generate_text(rng, count, ALPHABETS_BY_LANGUAGE[lang])
            for lang, count in mix.items()
        }
        for mix in mixes
    ]
    for text_by_lang, prediction in zip(
        parts,
        identified(spark, model, [" ".join(reversed(p.values())) for p in parts]),
        strict=True,
    ):
        sizes = {lang: len(text.encode()) for lang, text in text_by_lang.items()}
        assert [component.lang for component in prediction.mixture] == list(
            text_by_lang
        ) and prediction.lang == next(iter(text_by_lang))
        for component in prediction.mixture:
            assert component.proportion == pytest.approx(
                sizes[component.lang] / sum(sizes.values()), abs=0.03
            )
        assert prediction.score == pytest.approx(
            prediction.mixture[0].proportion, abs=0.01
        )


def test_handles_edge_case_rows(spark, model):
    assert model.languages == list(ALPHABETS_BY_LANGUAGE)
    for text, prediction in zip(
        EDGE_CASE_TEXTS, identified(spark, model, EDGE_CASE_TEXTS), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert (
                prediction.lang in ALPHABETS_BY_LANGUAGE and 0 <= prediction.score <= 1
            )
        else:
            assert tuple(prediction) == (UNDETERMINED, 0.0, [])
    assert (
        identified(spark, model, ["kale", "стол", "kale", None, "kale"])[::2]
        == identified(spark, model, ["kale"]) * 3
    )
    assert identified(spark, model, []) == []


def test_filter_returns_identified_rows_unchanged(spark, model):
    expected_rows = [
        (None, generate_text(random.Random(4), 30, ALPHABETS_BY_LANGUAGE["cc"]))
    ] * 2
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [
                *expected_rows,
                (1, None),
                (2, "1 + 2"),
                (3, "名前は何ですか"),
                (4, "qwxz vjjy hgfp"),
            ],
        )
    )
    assert collect_sorted_rows(
        model.keep_identified(docs_df, 0.1)
    ) == collect_sorted_rows(add_conflicting_columns(documents(spark, expected_rows)))


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_model = LanguageModel.train(
        documents(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    )
    assert [
        (prediction.lang, prediction.score)
        for prediction in identified(spark, tied_model, ["same"])
    ] == [("yy", pytest.approx(0.5, abs=0.01))]
    assert (
        identified(spark, LanguageModel.train(documents(spark, [])), ["text"])[0].lang
        == UNDETERMINED
    )


def test_identify_languages_is_accurate_on_held_out_documents(
    spark, larger_sample_dir, sample_documents
):
    rows = identify_languages(spark, larger_sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 3 == 1 for n in sample_documents
    }
    assert (
        np.mean(
            [
                row.lang_pred == sample_documents[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )
