"""End-to-end corpus pipeline tests: each stage is applied, and packing receives the output of the upstream stages."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from layerload.session import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    pack_token_ids,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_packing import (
    assert_full_sequences,
    assert_contiguous_pieces,
    encode_text,
)


def materialize_documents(spark, rows, data_dir):
    docs = add_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    )
    return materialize(docs, str(data_dir / "documents.parquet"))


def test_each_stage_handles_its_injected_cases(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        n: generate_text(rng, 20_000 if n == 39 else 150, ("aeiklm", "oustrn")[n % 2])
        for n in range(40)
    }
    clean_rows = [
        (n, text, ("aa", "bb", None)[n % 2 + (n == 7)], ("a", "b", None)[n % 3])
        for n, text in texts.items()
    ]
    passage, unique_text, null_id_text = (
        generate_text(rng, 60, "aeiklm") for _ in range(3)
    )
    no_language_rows = [(50, None, "aa"), (51, "", "aa"), (52, "12 34", None)]
    duplicate_rows = [clean_rows[0], (60, texts[1]), (61, texts[2] + " kale")]
    overlapping_rows = [
        (70, passage, "aa", "b"),
        (71, f"{unique_text}\n{passage}", "aa", "b"),
        (72, f"{texts[4]}\n{texts[6]}", "aa"),
    ]
    docs = materialize_documents(
        spark,
        [
            *clean_rows,
            *no_language_rows,
            *duplicate_rows,
            *overlapping_rows,
            (None, null_id_text, "aa", "b"),
        ],
        tmp_path,
    )

    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert id_counts["language_id"] == Counter([*texts, 0, 60, 61, 70, 71, 72, None])
    assert id_counts["near_dedup"] == Counter([*texts, 70, 71, 72, None])
    retained_texts = texts | {70: passage, 71: unique_text, None: null_id_text}
    assert {
        row.doc_id: (row.text, row.n_chars) for row in stage_outputs["substring_dedup"]
    } == {n: (t, len(t)) for n, t in retained_texts.items()}
    assert (
        set(stage_outputs["mixing"]) <= set(stage_outputs["substring_dedup"])
        and max(id_counts["mixing"].values()) == 3
    )

    tokens = {doc_id: encode_text(text) for doc_id, text in retained_texts.items()}
    packed_lengths = assert_contiguous_pieces(
        stage_outputs["packing"], lambda piece: (piece.doc_id, piece.copy), "start"
    )
    assert packed_lengths == {
        (n, copy): len(tokens[n])
        for n, count in id_counts["mixing"].items()
        for copy in range(count)
    }
    for piece in stage_outputs["packing"]:
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(tokens[piece.doc_id][piece.start :][: piece.length])
        )
    assert_full_sequences(stage_outputs["packing"], 2048)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_rows(docs)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_text_produces_no_sequences(spark, tmp_path, rows):
    materialize_documents(spark, rows, tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, tmp_path
):
    docs = materialize_documents(spark, [(1, "text"), (2, "1 + 2")], tmp_path)
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(
            spark, docs, str(tmp_path)
        ).collect()
    ] == [1]
