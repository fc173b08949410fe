"""Tests that span deduplication keeps only the first occurrence of a passage, matching a brute-force reference."""

import random

import pytest

from layerload.llm import sentence_spans
from layerload.llm.queries import remove_repeated_passages
from layerload.llm.sentence_spans import SpanDeduplicator, split_sentences
from layerload.session import materialize
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)


def reference_retained_words(
    rows, deduplicator: SpanDeduplicator
) -> dict[int, list[str]]:
    """Return each document's words after deduplication, comparing all sentence spans by brute force."""
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        sentences, removed = [
            tuple(sentence.split()) for sentence in split_sentences(text)
        ], set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                word_count = sum(map(len, span))
                if (
                    word_count >= deduplicator.enough_words
                    or len(span) >= deduplicator.sentences
                    and word_count >= deduplicator.min_words
                ):
                    removed.update(range(start, end) if span in seen else ())
                    seen.add(span)
        retained_words[doc_id] = [
            word
            for i, sentence in enumerate(sentences)
            if i not in removed
            for word in sentence
        ]
    return retained_words


def remove_spans(text: str, spans) -> str:
    for span in reversed(spans):
        text = text[: span.start] + text[span.end :]
    return text


def deduplicate_spans(spark, rows) -> dict:
    return dict(
        collect_sorted_rows(
            SpanDeduplicator()
            .deduplicate(documents(spark, rows))
            .select("doc_id", "text")
        )
    )


def test_splits_sentences_on_terminal_punctuation_and_line_breaks():
    text = 'Pi is 3.14. "Really?" Yes...  no\r\n\nend 你好。再见'
    assert split_sentences(f" \n{text}") == [
        "Pi is 3.14. ",
        '"Really?" ',
        "Yes...  ",
        "no\r\n\n",
        "end 你好。",
        "再见",
    ]


@pytest.mark.parametrize(
    "rule",
    [SpanDeduplicator(), SpanDeduplicator(2, 1, 1000), SpanDeduplicator(4, 12, 9)],
)
def test_minimal_span_deduplication_matches_brute_force(spark, rule):
    rng = random.Random(1)
    sentence_pool = [
        " ".join(words(rng, size)) + "." for size in (1, 1, 2, 3, 5, 8, 9, 13, 20, 41)
    ]
    separators = [" ", " ", "  ", "\n", "\n\n"]
    texts = [
        "".join(
            rng.choice(sentence_pool) + rng.choice(separators) for _ in range(n % 17)
        )
        for n in range(120)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    result = rule.deduplicate(documents(spark, rows)).collect()
    assert {row.doc_id: row.text.split() for row in result} == reference_retained_words(
        rows, rule
    )
    for row in result:
        original = dict(rows)[row.doc_id]
        assert remove_spans(original, row.removed_spans) == row.text
        assert row.removed_sentences == original.count(".") - row.text.count(".")


@pytest.mark.parametrize("stops", [(), (25,), (14, 21, 28, 36)])
def test_removes_mid_sentence_duplicates_over_fifty_words(spark, stops):
    passage_words = [
        word + "." * (i in stops) for i, word in enumerate(words(random.Random(7), 51))
    ]
    full_passage = " ".join(passage_words)
    short_passage = " ".join(passage_words[1:])
    texts = [f"A {full_passage} b.", f"C {full_passage} d.", f"E {short_passage} f."]
    assert deduplicate_spans(spark, enumerate(texts)) == {
        0: texts[0],
        1: "C d.",
        2: texts[2],
    }
    assert deduplicate_spans(spark, [(0, f"A {full_passage} b {full_passage} c.")]) == {
        0: f"A {full_passage} b c."
    }


@pytest.mark.parametrize("size", [1, 7, 51])
def test_anchor_deduplication_matches_brute_force_sliding_window(
    spark, no_broadcast, size
):
    rng = random.Random(8)
    rows = []
    seen = set()
    expected = {}
    word_pool = [
        *generate_text(rng, 3000).split(),
        *["la", "di", "da"] * 40,
        *rng.choices(["yes", "no"], k=200),
    ]
    for doc_id in range(150):
        offsets = rng.choices(range(len(word_pool)), k=doc_id % 5)
        doc_words = [
            word
            for offset in offsets
            for word in [
                *word_pool[offset : offset + rng.randint(30, 120)],
                *words(rng, offset % 3),
            ]
        ]
        removed = set()
        for start in range(len(doc_words) - size + 1):
            window = tuple(doc_words[start : start + size])
            removed.update(range(start, start + size) if window in seen else ())
            seen.add(window)
        rows.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" ", " ", "  ", "\n"]) for word in doc_words
                ),
            )
        )
        expected[doc_id] = [
            word for i, word in enumerate(doc_words) if i not in removed
        ]
    window_deduplicator = SpanDeduplicator(
        min_words=1000, enough_words=1000, window_words=size
    )
    result = window_deduplicator.deduplicate(documents(spark, rows)).collect()
    assert {row.doc_id: row.text.split() for row in result} == expected
    assert all(
        remove_spans(rows[row.doc_id][1], row.removed_spans) == row.text
        for row in result
    )


def test_frequent_passage_is_retained_only_in_first_document(spark, no_broadcast):
    rng = random.Random(2)
    passage = generate_text(rng, 51)
    unique_parts = [(generate_text(rng, 30), generate_text(rng, 30)) for _ in range(90)]
    rows = [
        (n, "\n".join([prefix, *[passage] * (n % 3 == 1), suffix]))
        for n, (prefix, suffix) in enumerate(unique_parts)
    ]
    assert deduplicate_spans(spark, rows) == {
        n: "\n".join(parts) for n, parts in enumerate(unique_parts)
    } | dict(rows[1:2])


def test_duplicate_spans_of_hot_key_are_grouped_per_text(
    spark, no_broadcast, monkeypatch
):
    rng, seen_lists = random.Random(6), []

    def materialize_spy(df):
        materialized_df = materialize(df)
        seen_lists.extend(row.seen for row in materialized_df.collect())
        return materialized_df

    monkeypatch.setattr(sentence_spans, "materialize", materialize_spy)
    originals = [(n, " ".join(words(rng, 45)) + ".") for n in range(50)]
    docs = documents(
        spark, [*originals, *((99, f"Own {n}. {passage}") for n, passage in originals)]
    )
    result = SpanDeduplicator().deduplicate(docs).select("doc_id", "text")
    assert collect_sorted_rows(result) == sort_rows(
        [*originals, *((99, f"Own {n}.") for n, _ in originals)]
    )
    assert list(map(len, seen_lists)) == [1] * len(originals)


def test_preserves_short_repeated_phrases_and_line_breaks(spark):
    passage = " ".join(words(random.Random(3), 45)) + "."
    texts = [
        f"Yes. No. Yes. {passage}",
        f"Yes. No. Yes.\nA. {passage}\n\nB.",
        f"{passage} C.",
        f"D.\n{passage}",
    ]
    assert deduplicate_spans(spark, enumerate(texts)) == {
        0: texts[0],
        1: "Yes. No. Yes.\nA.\n\nB.",
        2: "C.",
        3: "D.",
    }


def test_removes_duplicate_at_end_of_very_long_text(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 60)
    body = generate_text(rng, 200_000)
    assert deduplicate_spans(spark, [(1, f"{passage}\n{body}\n{passage}")]) == {
        1: f"{passage}\n{body}"
    }


def test_handles_edge_case_rows(spark):
    passage = generate_text(random.Random(5), 60)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (50, passage),
        (50, passage),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*unchanged_rows, (60, passage), (60, "Other.")])
    )
    result = SpanDeduplicator().deduplicate(docs)
    assert result.columns == [*docs.columns, "removed_sentences", "removed_spans"]
    assert collect_sorted_rows(result.select("doc_id", "text")) == sort_rows(
        [*unchanged_rows, (60, ""), (60, "Other.")]
    )
    assert collect_sorted_rows(SpanDeduplicator().clean(docs)) == collect_sorted_rows(
        add_conflicting_columns(documents(spark, [*unchanged_rows, (60, "Other.")]))
    )
    assert deduplicate_spans(spark, []) == {}


def test_job_empties_duplicate_texts_after_first_occurrence(
    spark, larger_sample_dir, sample_documents
):
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(spark, larger_sample_dir).collect()
    }
    seen = set()
    assert result.keys() == sample_documents.keys()
    for doc_id, document in sorted(sample_documents.items()):
        assert (
            remove_spans(document["text"], result[doc_id].removed_spans)
            == result[doc_id].text
        )
        if document["text"] in seen and len(document["text"].split()) >= 40:
            assert result[doc_id].text == ""
        seen.add(document["text"])
