"""Test that parallel packing matches a sequential round-robin schedule and includes every token exactly once."""

import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from layerload.llm.frames import repeat_rows
from layerload.llm.packing import MixturePacker
from layerload.llm.queries import pack_sequences, create_packing_encoder
from layerload.llm.round_robin import DeficitRoundRobin
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    documents,
    reference_token_ids,
    generate_text,
    add_conflicting_columns,
)


def encode_text(text: str | None) -> list[int]:
    return reference_token_ids("word_bpe_49k.json", text, 1)


def reference_queue_turns(schedule: DeficitRoundRobin) -> list[list[tuple]]:
    """Run deficit round-robin sequentially and return each queue's turns as (window, offset, position) tuples."""
    queues = schedule.queues
    remaining = [queue.tokens for queue in queues]
    deficits = [Fraction()] * len(queues)
    turns = [[] for _ in queues]
    for window in range(-(-sum(remaining) // schedule.window)):
        capacity = schedule.window
        for i, queue in enumerate(queues):
            deficits[i] += Fraction(capacity * queue.weight, queue.weight_from_here)
            allocated = min(
                max(deficits[i] // 1, capacity - sum(remaining[i + 1 :])), remaining[i]
            )
            if allocated:
                turns[i].append(
                    (window, schedule.window - capacity, queue.tokens - remaining[i])
                )
            deficits[i], remaining[i], capacity = (
                deficits[i] - allocated,
                remaining[i] - allocated,
                capacity - allocated,
            )
    return turns


def assert_contiguous_pieces(pieces, group_key, position_col: str) -> dict:
    """Assert that each group's pieces are contiguous from position 0, and return the total length per group."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert piece[position_col] == end_offsets[group_key(piece)] and piece.length > 0
        end_offsets[group_key(piece)] += piece.length
    return end_offsets


def assert_full_sequences(pieces, window_size: int) -> None:
    lengths = assert_contiguous_pieces(
        pieces, lambda piece: piece.sequence_id, "offset"
    )
    assert [lengths[sequence_id] for sequence_id in range(len(lengths) - 1)] == [
        window_size
    ] * (len(lengths) - 1)
    assert 0 < lengths[len(lengths) - 1] <= window_size


def count_tokens_by_source(pieces) -> dict[int, Counter]:
    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece.sequence_id][piece.source] += piece.length
    return token_counts


@pytest.mark.parametrize("seed", range(30))
def test_queue_turns_match_sequential_reference_for_any_token_range(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 3, 50, 700, 2000]) for _ in range(rng.randint(1, 7))]
    sources = [
        (str(n), size, size if seed % 3 == 0 else rng.choice([0.001, 1, 2, 50]))
        for n, size in enumerate(sizes)
    ]
    schedule = DeficitRoundRobin(sources, rng.choice([1, 4, 64]))
    for queue_index, expected in enumerate(reference_queue_turns(schedule)):
        total = schedule.queues[queue_index].tokens
        for start, stop in ((0, total), sorted(rng.sample(range(total + 1), 2))):
            first_position = max(
                position for _, _, position in expected if position <= start
            )
            actual = list(zip(*schedule.turns(queue_index, start, stop), strict=True))
            assert actual == [
                turn for turn in expected if first_position <= turn[2] < stop
            ]


def test_schedule_is_exact_for_100_trillion_tokens():
    schedule = DeficitRoundRobin([("a", 25 * 10**12, 1), ("b", 75 * 10**12, 3)], 2048)
    windows, offsets, positions = schedule.turns(
        1, 1536 * 4 * 10**10, 1536 * 4 * 10**10 + 1
    )
    assert (windows.tolist(), offsets.tolist(), positions.tolist()) == (
        [4 * 10**10],
        [512],
        [1536 * 4 * 10**10],
    )


def test_windows_match_target_mix_until_source_is_exhausted(spark, no_broadcast):
    rng = random.Random(1)
    weights = {"a": 5, "b": 2, None: 1}
    rows = [
        (n, generate_text(rng, rng.randint(1, 60)), None, rng.choice(list(weights)))
        for n in range(400)
    ]
    packer = MixturePacker(create_packing_encoder(spark), window=50, weights=weights)
    pieces_df = packer.pieces(documents(spark, rows))
    assert collect_sorted_rows(pieces_df) == collect_sorted_rows(
        packer.pieces(documents(spark, rows[::-1], partitions=5))
    )
    windows = count_tokens_by_source(pieces_df.collect())
    for sequence_id in range(len(windows) - 1):
        if windows[sequence_id].keys() == windows[sequence_id + 1].keys():
            total_weight = sum(map(weights.get, windows[sequence_id]))
            assert all(
                abs(count - 50 * weights[source] / total_weight) < 2
                for source, count in windows[sequence_id].items()
            )
    with pytest.raises(ValueError, match="positive weight"):
        packer.pieces(documents(spark, [(1, "text", None, "unlisted")]))


def test_packs_edge_case_rows_without_truncation_and_pads_last_sequence(spark):
    rows = [
        (n, text, None, (None, "")[n % 2]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "no id"),
        *[(50, "came twice")] * 2,
        (51, generate_text(random.Random(2), 30_000), None, "long"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    packer = MixturePacker(create_packing_encoder(spark), window=512)
    pieces = packer.pieces(docs_df).orderBy("sequence_id", "offset").collect()
    assert_full_sequences(pieces, 512)
    expected = defaultdict(bytes)
    actual = defaultdict(bytes)
    for doc_id, text, *_ in rows:
        expected[doc_id] += pack_token_ids(encode_text(text))
    for piece in pieces:
        actual[piece.key.doc_id] += piece.ids
    assert actual == expected

    sequences = packer.sequences(docs_df, pad_id=7).orderBy("sequence_id").collect()
    padding = pack_token_ids([7] * (512 - sequences[-1].n_tokens))
    assert (
        b"".join(sequence.ids for sequence in sequences)
        == b"".join(piece.ids for piece in pieces) + padding
    )
    assert [start for sequence in sequences for start in sequence.piece_starts] == [
        piece.offset for piece in pieces
    ]
    assert packer.sequences(documents(spark, [])).collect() == []


def test_copies_are_numbered_per_key_and_spread_across_sequences(spark, no_broadcast):
    rng = random.Random(3)
    rows = [(n, generate_text(rng, 12), None, "a") for n in range(60)]
    rows += [
        *rows[:1] * 40,
        (1, "same id"),
        (1, "same id", None, "b"),
        (2, None),
        (2, None),
        (2, ""),
    ]
    rows += [(None, f"no id {n % 70}") for n in range(100)]
    packer = MixturePacker(create_packing_encoder(spark), window=64, copy="copy")
    pieces = (
        packer.pieces(add_conflicting_columns(documents(spark, rows)))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert (
        pieces
        == packer.pieces(documents(spark, rows[::-1], 5))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert_full_sequences(pieces, 64)

    actual = defaultdict(bytes)
    for piece in pieces:
        actual[piece.key.doc_id, piece.key.copy] += piece.ids
    assert actual.keys() == {
        (n, copy)
        for n, count in Counter(row[0] for row in rows).items()
        for copy in range(count)
    }
    expected = Counter(
        (doc_id, pack_token_ids(encode_text(text))) for doc_id, text, *_ in rows
    )
    assert Counter((doc_id, ids) for (doc_id, _), ids in actual.items()) == expected
    copy_sequence_ids = [piece.sequence_id for piece in pieces if piece.key.doc_id == 0]
    assert (
        max(copy_sequence_ids) - min(copy_sequence_ids) > 0.8 * pieces[-1].sequence_id
    )
    assert packer.pieces(documents(spark, [])).collect() == []


def test_repeat_rows_distributes_large_repeat_counts_across_partitions(spark):
    counts = [1, 16, 17, 25, 10_007]
    repeated_df = repeat_rows(
        spark.range(1).select(F.explode(F.lit(counts)).alias("times")),
        "times",
        "number",
    )
    actual = repeated_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (count, index) for count in counts for index in range(count)
    ]
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4


def test_packing_distributes_skewed_key_across_partitions(spark):
    docs_df = documents(spark, [(None, f"text number {n}") for n in range(2000)])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pieces_df = MixturePacker(create_packing_encoder(spark), window=2).pieces(
            docs_df
        )
        tokens_per_partition = dict(
            pieces_df.groupBy(F.spark_partition_id()).sum("length").collect()
        )
    assert max(tokens_per_partition.values()) < sum(tokens_per_partition.values()) / 3


def test_pack_sequences_preserves_all_tokens_and_source_proportions(
    spark, larger_sample_dir, sample_documents
):
    pieces = pack_sequences(spark, larger_sample_dir).collect()
    token_ids_by_doc = {
        doc_id: encode_text(document["text"])
        for doc_id, document in sample_documents.items()
    }
    assert assert_contiguous_pieces(pieces, lambda piece: piece.doc_id, "start") == {
        n: len(token_ids) for n, token_ids in token_ids_by_doc.items()
    }
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(pack_token_ids(token_ids[piece.start :][: piece.length])),
        )
    assert_full_sequences(pieces, 2048)
    windows = count_tokens_by_source(pieces)
    totals = sum(windows.values(), Counter())
    for sequence_id in range(len(windows) - 1):
        assert all(
            abs(windows[sequence_id][source] - 2048 * size / totals.total()) < 4
            for source, size in totals.items()
        )
