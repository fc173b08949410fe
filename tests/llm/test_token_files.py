"""Round-trip tests: ids read from token files exactly match the tokenizer's output for the full text."""

import itertools
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from layerload.llm import tokenizing
from layerload.llm.patched_blocks import BLOCK, decode_blocks, encode_blocks
from layerload.llm.queries import store_token_ids
from layerload.llm.token_files import (
    TokenFile,
    TokenFileWriter,
    list_token_files,
    read_token_files,
    write_token_files,
)
from layerload.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from tests.helpers import sort_rows, collect_sorted_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    documents,
    reference_token_ids,
    generate_text,
    add_conflicting_columns,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def encode_texts(encoder: DocumentEncoder, texts) -> list[list[int]]:
    chunks = encoder.encode(
        pa.record_batch({"text": pa.array(texts, pa.string())}), "text"
    )
    return [
        ids[start:end].tolist()
        for _, ids, offsets in chunks
        for start, end in itertools.pairwise(offsets)
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CHUNK_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 300)
    rng = random.Random(1)
    fragments = [
        *" " * 12,
        *"aaetsdZ'1.\n\t\x1c\x85\xa0 　 é̈Σ名🎬",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)),
    ]
    encoder = DocumentEncoder(spark, get_tokenizer_path(name), 7)
    assert encode_texts(encoder, texts) == [
        reference_token_ids(name, text, 7) for text in texts
    ]
    assert encode_texts(encoder, [None, ""]) == [[7], [7]]


def test_encodes_full_text_when_tokenizer_does_not_split_on_spaces(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    texts = ["one two three", "", "two"]
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.save(path := str(tmp_path / "unsplit.json"))
    assert encode_texts(DocumentEncoder(spark, path, 0), texts) == [
        [*tokenizer.encode(text).ids, 0] for text in texts
    ]


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    (ids,) = encode_texts(
        DocumentEncoder(
            spark, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 0, special_as_text=True
        ),
        ["<|endoftext|>"],
    )
    assert 50256 not in ids


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
@pytest.mark.parametrize("count", [1, BLOCK - 1, BLOCK, 40 * BLOCK + 3])
def test_blocks_round_trip_at_every_bit_width(count, percentile):
    rng = np.random.default_rng(count)
    values = (
        rng.integers(0, 1 << 32, count) >> (np.arange(count) // BLOCK % 33)
    ).astype(np.uint32)
    values[rng.random(count) < 0.03] = (1 << 32) - 1
    assert np.array_equal(
        decode_blocks(encode_blocks(values, percentile))[:count], values
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 1_000_000 + np.arange(BLOCK, dtype=np.uint32) % 8
    values[[5, 200]] += 1 << 20
    blocks = encode_blocks(values, 90)
    assert (blocks.minimums.tolist(), blocks.widths.tolist(), blocks.rows.nbytes) == (
        [1_000_000],
        [3],
        3 * BLOCK // 8,
    )
    assert (blocks.exception_positions.tolist(), blocks.exception_highs.tolist()) == (
        [5, 200],
        [1 << 17] * 2,
    )


def test_supports_range_reads_and_rejects_truncated_file():
    ids = np.random.default_rng(1).zipf(1.3, 5000).astype(np.uint32)
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink, 90)
    for doc_id, doc_tokens in enumerate(np.split(ids, [1, 700, 701])):
        writer.add(pa.array([doc_id]), doc_tokens, np.array([0, len(doc_tokens)]))
    writer.finish()
    content = sink.getvalue()
    token_file = TokenFile(pa.BufferReader(content))
    for start, stop in ((0, 5000), (0, 0), (255, 257), (256, 512), (4999, 5000)):
        assert np.array_equal(token_file.ids(start, stop), ids[start:stop])
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    rng = random.Random(2)
    output_dir = str(tmp_path / "token files")
    phrase = generate_text(rng, 40) + " "
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-(2**63), "b"),
        (7, "a"),
        (7, "a"),
        (30, phrase * 20_000),
        (30, "~"),
    ]
    encoder = DocumentEncoder(spark, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 2)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            add_conflicting_columns(documents(spark, rows)),
            output_dir,
            encoder,
            file_tokens=1000,
        )
    # Simulate a partial file left behind by a lost executor.
    Path(output_dir, "tokens-0000000-00000-999.pfor").write_bytes(b"half a file")

    ids = [
        reference_token_ids(BYTE_LEVEL_TOKENIZER, text, 2)
        for _, text in sort_rows(rows)
    ]
    offsets = itertools.accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, pack_token_ids(doc_tokens))
        for (doc_id, _), start, doc_tokens in zip(
            sort_rows(rows), offsets, ids, strict=False
        )
    ]
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == expected
    files = list_token_files(spark, output_dir).collect()
    assert (
        max(file.part for file in files) > 1 and max(file.number for file in files) > 0
    )


def test_hot_key_is_written_across_tasks_and_preserves_order(spark, tmp_path):
    rng = random.Random(3)
    texts = sorted(generate_text(rng, 20) for _ in range(400))
    encoder = DocumentEncoder(spark, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 2)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            documents(spark, [(7, text) for text in texts]), str(tmp_path), encoder
        )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.ids for row in stored_rows] == [
        pack_token_ids(reference_token_ids(BYTE_LEVEL_TOKENIZER, text, 2))
        for text in texts
    ]
    assert (
        max(
            file.n_documents
            for file in list_token_files(spark, str(tmp_path)).collect()
        )
        < len(texts) / 4
    )


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        DocumentEncoder(spark, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 2),
    )
    assert (
        read_token_files(spark, str(tmp_path)).collect()
        == list(tmp_path.glob("*.pfor"))
        == []
    )


def test_job_output_matches_reference_tokenizer(
    spark, larger_sample_dir, sample_documents
):
    expected, start = [], 0
    for doc_id, document in sorted(sample_documents.items()):
        ids = reference_token_ids(BYTE_LEVEL_TOKENIZER, document["text"], 2)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert collect_sorted_rows(store_token_ids(spark, larger_sample_dir)) == expected
