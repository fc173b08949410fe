"""Pack documents into training sequences that each mix the sources in target proportions.

Each source is a token queue with its documents in seeded random order, and ``DeficitRoundRobin`` fills the context
windows from these queues. Texts are tokenized once and their token ids are shuffled once. Each queue is partitioned
into stripes so that many tasks can pack a large source; only one total per source is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerload.llm.frames import (
    repeat_rows,
    get_stripe_count,
    unit_hash,
    with_prefix_sum,
)
from layerload.llm.round_robin import DeficitRoundRobin
from layerload.llm.tasks import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    iter_slices,
)
from layerload.llm.tokenizing import DocumentEncoder
from layerload.session import materialize, create_scratch_folder, create_small_df

# Capped because the schedule has one entry per source and is sent to every task.
MAX_SOURCES = 10_000

_TOKENS_PER_CHUNK = 1 << 20
_ENCODED_SCHEMA = (
    "source string, content long, copies long, doc_tokens long, ids binary"
)
_PIECE_SCHEMA = "source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class MixturePacker:
    """Packs sequences of ``window`` tokens, each mixing the sources according to ``weights`` to within a few tokens.

    Without weights, each source's target is its share of all tokens, and the mix is constant across sequences. If
    weights are given, every source needs a positive one, and an exhausted source's share is redistributed to the rest.
    Every token is packed exactly once, and only the last sequence can be short. The result depends only on the input
    rows and the seed.

    A null or empty text encodes to just the end token, and long texts are split across as many sequences as needed.
    Null is a valid source and a valid key. Empty input returns no rows, and other columns are ignored.

    Rows with duplicate ``keys`` are all packed, and are adjacent in the queue if their source and text also match. For
    an upsampled corpus, set ``copy`` to a field name: the field is added to the key and numbers each key's rows from 0.
    Identical rows are then tokenized only once, and their copies get independent positions in the queue.
    """

    encoder: DocumentEncoder
    window: int = 2048
    weights: Mapping[str | None, float] | None = None
    seed: int = 0
    keys: Sequence[str] = ("doc_id",)
    source: str = "source"
    text: str = "text"
    copy: str | None = None

    def __post_init__(self):
        if self.copy in self.keys:
            raise ValueError(
                f"{self.copy} is a key already; number the copies under another name"
            )

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return one row per document piece: the ``key`` struct, ``source``, ``doc_tokens``, ``start`` within the
        document, ``length``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian uint32.
        """
        spark = docs.sparkSession
        encoded = self._encoded(docs)
        schedule = self._schedule(encoded)
        max_stripes = get_stripe_count(spark)
        queues = [
            {
                "name": queue.source,
                "turn": queue_idx,
                "stripes": min(1 + queue.tokens // (64 * self.window), max_stripes),
            }
            for queue_idx, queue in enumerate(schedule.queues)
        ]
        queues_df = F.broadcast(
            create_small_df(spark, queues, "name string, turn int, stripes int")
        )
        df = self._numbered_copies(encoded) if self.copy else encoded
        hashed = df.withColumn("place", unit_hash(F.lit(self.seed), "key", "content"))
        striped = hashed.join(queues_df, F.col("source").eqNullSafe(F.col("name")))
        striped = striped.withColumn(
            "stripe", F.floor(F.col("place") * F.col("stripes"))
        )
        sort_cols = ["place", "key", "ids"]
        queued = with_prefix_sum(
            striped, "position", F.col("doc_tokens"), ["turn"], "stripe", sort_cols
        )
        queued = queued.select("key", "source", "doc_tokens", "turn", "position", "ids")
        return queued.mapInArrow(
            partial(self._cut, schedule), _schema_with_key(queued, _PIECE_SCHEMA)
        )

    def sequences(self, docs: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` padded to the window size, and
        ``piece_starts``, the offsets at which attention should be reset.
        """
        pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
        grouped = (
            self.pieces(docs)
            .groupBy("sequence_id")
            .agg(F.sum("length").alias("n_tokens"), pieces)
        )
        token_ids = F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        )
        padded = F.rpad(
            token_ids, 4 * self.window, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids")
        return grouped.select(
            "sequence_id",
            "n_tokens",
            padded,
            F.col("pieces.offset").alias("piece_starts"),
        )

    @property
    def _stored_type(self) -> np.dtype:
        return np.min_scalar_type(self.encoder.largest_id)

    def _encoded(self, docs: DataFrame) -> DataFrame:
        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, token_ids, offsets in (
                chunk
                for batch in batches
                for chunk in self.encoder.encode(batch, "text")
            ):
                with_counts = rows.append_column(
                    "doc_tokens", pa.array(np.diff(offsets))
                )
                yield with_counts.append_column(
                    "ids", to_binary_array(token_ids.astype(self._stored_type), offsets)
                )

        df = docs.select(
            F.struct(*self.keys).alias("key"),
            F.col(self.source).cast("string").alias("source"),
            F.col(self.text).alias("text"),
        )
        copy_counts = (
            df.groupBy(*df.columns).count()
            if self.copy
            else df.withColumn("count", F.lit(1).cast("long"))
        )
        content_hash = F.xxhash64(
            "source", F.isnull("source"), "text", F.isnull("text")
        ).alias("content")
        df = copy_counts.select(
            "key", "source", content_hash, F.col("count").alias("copies"), "text"
        )
        schema = _schema_with_key(df, _ENCODED_SCHEMA)
        path = f"{create_scratch_folder(docs.sparkSession)}/encoded"
        df.mapInArrow(encode_batches, schema).write.parquet(path, compression="zstd")
        return docs.sparkSession.read.schema(schema).parquet(path)

    def _numbered_copies(self, encoded: DataFrame) -> DataFrame:
        """Expand each distinct row into its original copies, numbered consecutively across rows that share a key."""
        stripe = F.pmod("content", F.lit(get_stripe_count(encoded.sparkSession))).alias(
            "stripe"
        )
        copy_counts = encoded.select("key", "content", "copies", stripe)
        copy_offsets = with_prefix_sum(
            copy_counts, "earlier", F.col("copies"), ["key"], "stripe", ["content"]
        )
        nonzero_offsets = materialize(
            copy_offsets.filter("earlier > 0").select("key", "content", "earlier")
        )
        expanded = repeat_rows(
            encoded.join(nonzero_offsets, ["key", "content"], "left"),
            "copies",
            "repeat",
        )
        return expanded.withColumn(
            "key",
            F.col("key").withField(
                self.copy, F.col("repeat") + F.zeroifnull("earlier")
            ),
        )

    def _schedule(self, encoded: DataFrame) -> DeficitRoundRobin:
        token_counts = encoded.groupBy("source").agg(
            F.sum(F.col("doc_tokens") * F.col("copies"))
        )
        totals = dict(token_counts.orderBy("source").take(MAX_SOURCES + 1))
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"more than {MAX_SOURCES} sources cannot share a window; mix by a coarser column"
            )
        weights = totals if self.weights is None else self.weights
        if unweighted := [
            source for source in totals if not weights.get(source, 0) > 0
        ]:
            raise ValueError(f"these sources need a positive weight: {unweighted}")
        return DeficitRoundRobin(
            [(source, tokens, weights[source]) for source, tokens in totals.items()],
            self.window,
        )

    def _cut(
        self, schedule: DeficitRoundRobin, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows in (run for batch in batches for run in _split_contiguous_runs(batch)):
            doc_bounds = rows["position"][0].as_py() + lengths_to_offsets(
                rows["doc_tokens"].to_numpy()
            )
            sequence_ids, offsets, turn_starts = schedule.turns(
                rows["turn"][0].as_py(), int(doc_bounds[0]), int(doc_bounds[-1])
            )
            piece_bounds = np.union1d(doc_bounds, turn_starts[1:])
            piece_starts = piece_bounds[:-1]
            doc_idx, turn_idx = (
                doc_bounds.searchsorted(piece_starts, "right") - 1,
                turn_starts.searchsorted(piece_starts, "right") - 1,
            )
            token_ids = (
                flatten_bytes(rows["ids"])[0].view(self._stored_type).astype("<u4")
            )
            yield pa.record_batch(
                {
                    **{
                        name: rows[name].take(doc_idx)
                        for name in ("key", "source", "doc_tokens")
                    },
                    "start": piece_starts - doc_bounds[doc_idx],
                    "length": np.diff(piece_bounds),
                    "sequence_id": sequence_ids[turn_idx],
                    "offset": offsets[turn_idx] + piece_starts - turn_starts[turn_idx],
                    "ids": to_binary_array(token_ids, piece_bounds - piece_bounds[0]),
                }
            )


def _schema_with_key(df: DataFrame, ddl: str) -> StructType:
    return StructType([df.schema["key"], *StructType.fromDDL(ddl)]).toNullable()


def _split_contiguous_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into size-bounded runs of consecutive documents from the same queue."""
    queue_ids, positions, sizes = (
        batch[name].to_numpy() for name in ("turn", "position", "doc_tokens")
    )
    split_points = (
        np.flatnonzero((np.diff(queue_ids) != 0) | (np.diff(positions) != sizes[:-1]))
        + 1
    )
    for run_start, run_stop in pairwise([0, *split_points.tolist(), len(batch)]):
        for chunk_start, chunk_stop in iter_slices(
            lengths_to_offsets(sizes[run_start:run_stop]), _TOKENS_PER_CHUNK
        ):
            yield batch.slice(run_start + chunk_start, chunk_stop - chunk_start)
