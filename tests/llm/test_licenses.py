"""Test that the license scan agrees with brute-force template matching, regardless of a notice's position."""

import math
import random
import re

import pytest

from layerload.llm.license_templates import TEMPLATES, Template
from layerload.llm.licenses import (
    PASSAGE_SHINGLES,
    WINDOW_SHINGLES,
    LicenseScanner,
    choose_lsh_params,
)
from layerload.llm.queries import scan_licenses
from tests.helpers import sort_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(tokens, tokens[1:], tokens[2:], strict=False))


TEMPLATE_SHINGLES = {template: shingles(template.text) for template in TEMPLATES}


def reference_license_matches(text: str | None) -> list[tuple]:
    text_shingles = shingles(text)
    scores = {
        template: len(template_shingles & text_shingles) / len(template_shingles)
        for template, template_shingles in TEMPLATE_SHINGLES.items()
    }
    matches = {template: score for template, score in scores.items() if score >= 0.8}
    best_by_family = {
        t.family: max(
            score for other, score in matches.items() if other.family == t.family
        )
        for t in matches
    }
    return sorted(
        {
            (template.license, score)
            for template, score in matches.items()
            if score == best_by_family[template.family]
        }
    )


def assert_licenses_match_reference(result_df, rows) -> None:
    actual = [
        (row.doc_id, [(match.license, match.containment) for match in row.matches])
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_license_matches(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("size", range(1, PASSAGE_SHINGLES + 1))
def test_lsh_params_bound_false_negative_rate_at_threshold(size):
    rows, bands = choose_lsh_params(size, 0.8, 1e-4)
    overlap = math.ceil(size * 4 / 5)
    assert (1 - (overlap / (WINDOW_SHINGLES + size - overlap)) ** rows) ** bands <= 1e-4


def test_intact_corrupted_and_truncated_notices_match_reference_at_every_offset(
    spark, no_broadcast
):
    rng, texts = random.Random(1), []
    for template in TEMPLATES:
        for offset in range(1, PASSAGE_SHINGLES + 1):
            tokens = template.text.split()
            corrupted = [word if rng.random() < 0.95 else "smudge" for word in tokens]
            for notice in (
                " ".join(tokens),
                "\n * ".join(corrupted).upper(),
                " ".join(tokens[: len(tokens) * offset // 9]),
            ):
                texts.append(
                    f"{generate_text(rng, offset + 20)} {notice} {generate_text(rng, offset**2)}"
                )
    assert_licenses_match_reference(
        LicenseScanner().scan(documents(spark, enumerate(texts))), enumerate(texts)
    )


def test_each_template_matches_only_its_own_license():
    assert all(
        reference_license_matches(template.text) == [(template.license, 1.0)]
        for template in TEMPLATES
    )


def test_reports_separate_notices_from_same_license_family(spark):
    rng = random.Random(3)
    gnu = {
        template.license: template.text
        for template in TEMPLATES
        if "redistribute it" in template.text
    }
    non_commercial = (
        "Creative Commons Attribution-NonCommercial 4.0 International Public License"
    )
    # The notices and their corruptions are synthetic test data.
    cases = [
        ("Licensed under CC BY 4.0.", non_commercial, ["CC-BY-4.0", "CC-BY-NC-4.0"]),
        (
            "Creative Commons Attribution 4.0 International License",
            non_commercial,
            ["CC-BY-4.0", "CC-BY-NC-4.0"],
        ),
        (
            gnu["GPL-2.0"],
            gnu["AGPL-3.0"].replace("the GNU", "a GNU"),
            ["AGPL-3.0", "GPL-2.0"],
        ),
        (gnu["GPL-2.0"], gnu["LGPL-3.0"], ["GPL-2.0", "LGPL-3.0"]),
        (gnu["GPL-3.0"], gnu["GPL-3.0"], ["GPL-3.0"]),
        (*gnu["GPL-3.0"].split(",", 1), ["GPL-3.0"]),
    ]
    texts = [
        f"{first} {gap} {second}"
        for gap in (generate_text(rng, 100), "")
        for first, second, _ in cases
    ]
    result = (
        LicenseScanner()
        .scan(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [[match.license for match in row.matches] for row in result] == [
        licenses for *_, licenses in cases
    ] * 2
    assert result[2].matches[0].near_word > 100 > result[2].matches[1].near_word


def test_handles_edge_case_rows(spark):
    reserved_notice = "All rights reserved"
    dual_license = "Released under the MIT License. Licensed under CC BY-NC 4.0."
    long_text = f"{generate_text(random.Random(2), 200_000)} {reserved_notice}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, reserved_notice),
        (50, dual_license),
        (50, dual_license),
        (50, "none of them"),
        (51, long_text),
    ]
    result_df = LicenseScanner().scan(
        add_conflicting_columns(
            documents(spark, [*rows, (52, f"{reserved_notice}. " * 5000)])
        )
    )
    assert_licenses_match_reference(result_df, [*rows, (52, reserved_notice)])
    assert (
        0
        <= 200_000 - result_df.filter("doc_id = 51").first().matches[0].near_word
        < WINDOW_SHINGLES
    )
    assert LicenseScanner().scan(documents(spark, [])).collect() == []


def test_custom_templates_require_minimum_length(spark):
    docs_df = documents(spark, [(1, "Für den internen Gebrauch bestimmt!")])
    (row,) = (
        LicenseScanner([Template("Internal", "own", "für den internen Gebrauch")])
        .scan(docs_df)
        .collect()
    )
    assert row.matches[0].license == "Internal"
    with pytest.raises(ValueError, match="3 words"):
        LicenseScanner([Template("MIT", "MIT", "MIT License")]).scan(docs_df)


def test_scan_licenses_matches_reference_on_sample_data(
    spark, larger_sample_dir, sample_documents
):
    result_df = scan_licenses(spark, larger_sample_dir)
    assert_licenses_match_reference(
        result_df,
        [(doc_id, document["text"]) for doc_id, document in sample_documents.items()],
    )
    assert not result_df.filter("has_license").isEmpty()
