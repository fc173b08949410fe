"""Removing passages that the corpus already holds, by sliding spans of sentences.

A run of sentences counts as a passage once it is long enough. Every sentence of a repeated passage lies in one of its
shortest sub-runs that still count, so only those are hashed: the shortest that starts, and the shortest that ends, at
each sentence. The hashes are joined over the whole corpus, and only documents that hold a repeat are rewritten.

A long passage may also start and end inside sentences, so windows of words are compared too. They are too many to join
one by one. Each has an anchor, the least hash among its shorter runs of words, which equal windows share and
neighbouring ones mostly do. Where all holders of an anchor have the same windows around it, the anchor stands for them.
Only the windows of the other anchors, at the edges of repeats, are joined singly.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from layerload.llm.frames import (
    broadcast_if_small,
    aggregate_by_key,
    scratch_tables,
    unique_column_name,
)
from layerload.llm.tasks import lengths_to_offsets, ship_package, iter_text_chunks
from layerload.session import materialize

# A sentence ends with a line, with an ideographic stop, or with a stop, any closing marks and white space.
_SENTENCE_END = re.compile(
    r"""([.!?…\n。！？](?:(?<=[\n。！？])\s*|["'”’»)\]]*+\s+))"""
)
_WORD_AND_WHITESPACE = re.compile(r"\S+\s*")

_CHUNK_BYTES = 2 << 20
_REMOVED_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_REWRITE_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("sentences", pa.int32()),
        ("cuts", pa.list_(_REMOVED_SPAN_TYPE)),
    ]
)
_REMOVED_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def split_sentences(text: str) -> list[str]:
    """The sentences with the white space after each; together they are the text without its leading white space."""
    *parts, last = _SENTENCE_END.split(text.lstrip())
    sentences = list(map(operator.add, parts[::2], parts[1::2]))
    return [*sentences, last] if last else sentences


def _hash_strings(strings: Iterable[str]) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(xxh3_64_digest, map(str.encode, strings))), np.uint64
    )


@cache
def _position_weights(length: int) -> np.ndarray:
    return _hash_strings(map(str, range(length))) | 1


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` hashed words, mixed so that sums of them tell sets of runs apart."""
    runs = np.correlate(words, _position_weights(length))
    runs = (runs ^ runs >> 32) * 0x9E3779B97F4A7C15
    return (runs ^ runs >> 29).view(np.int64)


def _build_span_batch(
    keys: pa.RecordBatch, first: int, spans: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """A row for each span of the consecutive documents from ``first`` on."""
    owners = np.repeat(first + np.arange(len(spans)), list(map(len, spans)))
    return keys.take(owners).append_column("span", pa.array(np.concatenate(spans)))


@dataclass(frozen=True)
class SpanDeduplicator:
    """Removes every word that is covered by a repeat of an earlier passage.

    A passage is a run of at least ``sentences`` sentences with at least ``min_words`` words, which spares stock
    phrases that recur by chance, or a run of fewer sentences with ``enough_words`` words, or any ``window_words`` words
    in a row, wherever in a sentence they start and end. Earlier means a smaller id or, within a document, an earlier
    start. Passages compare exactly but for the kind and amount of white space. They are known by 64-bit hashes: among
    10^12 of them, about one in 10^7 is mistaken for a repeat.
    """

    sentences: int = 3
    min_words: int = 25
    enough_words: int = 40
    doc_id: str = "doc_id"
    text: str = "text"
    window_words: int = 51

    def __post_init__(self):
        if (
            min(self.sentences, self.min_words, self.enough_words, self.window_words)
            < 1
        ):
            raise ValueError("a passage needs at least one sentence and one word")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Every row with its text cleaned, the number of wholly ``removed_sentences``, and ``removed_spans`` as code
        point ranges of the original. Columns of these two names are replaced, and all others pass through.

        Null and empty texts stay as they are, as does the text of a row with a null id, which takes no part. A text
        that is all repeats becomes empty. Rows with equal ids do not count as earlier than each other, so repeated
        rows get the same result. Texts of any length are handled whole. An empty table gives no rows.
        """
        rewritten, result = self._rewritten(docs)
        return rewritten.withColumns(
            {
                "removed_sentences": F.coalesce(F.col(result)["sentences"], F.lit(0)),
                "removed_spans": F.coalesce(
                    F.col(result)["cuts"], F.array().cast(_REMOVED_SPANS_SCHEMA)
                ),
            }
        ).drop(result)

    def clean(self, docs: DataFrame) -> DataFrame:
        """The same rows and columns with cleaned texts, but without the documents that were all repeats."""
        rewritten, result = self._rewritten(docs)
        return rewritten.filter(
            F.col(result).isNull() | F.col(self.text).rlike(r"(?U)\S")
        ).drop(result)

    def _rewritten(self, docs: DataFrame) -> tuple[DataFrame, str]:
        ship_package(docs.sparkSession)
        key, variant, seen, result = (
            unique_column_name(docs, name)
            for name in ("holder", "variant", "seen", "rewritten")
        )
        keyed = docs.withColumns(
            {key: F.col(self.doc_id).cast("long"), variant: F.hash(self.text)}
        )
        repeats = self._repeats(
            keyed.select(key, variant, self.text)
            .toDF("doc_id", "variant", "text")
            .dropna()
        )

        @F.arrow_udf(f"text string, sentences int, cuts {_REMOVED_SPANS_SCHEMA}")
        def rewrite(texts: pa.Array, hashes: pa.Array) -> pa.Array:
            cleaned = [
                (
                    self._without(text.as_py(), known.values.to_numpy())
                    if text.is_valid
                    else None
                )
                for text, known in zip(texts, hashes, strict=True)
            ]
            return pa.array(cleaned, _REWRITE_RESULT_TYPE)

        # Marked as nondeterministic, the function is not copied into later filters and so runs once.
        outcome = rewrite.asNondeterministic()(
            F.when(F.col(seen).isNotNull(), F.col(self.text)), seen
        )
        joined = keyed.join(
            repeats.toDF(key, variant, seen), [key, variant], "left"
        ).withColumn(result, outcome)
        cleaned = joined.withColumn(
            self.text, F.coalesce(F.col(result)["text"], self.text)
        )
        return cleaned.drop(key, variant, seen), result

    def _repeats(self, rows: DataFrame) -> DataFrame:
        """For each document with any repeat, its spans, windows and anchors that stand for text of an earlier one.

        ``variant`` keeps different texts of one id apart, so that a list stays as short as its text however many rows
        share the id. Two texts that share a variant by chance only get a longer list than they need.
        """
        with scratch_tables(rows.sparkSession) as store:
            spans = store(
                rows.mapInArrow(
                    self._list_spans,
                    "doc_id long, variant int, span long, context long",
                )
            )
            shared = store(self._shared(spans.filter(F.col("span").isNotNull())))
            unsure = shared.filter("NOT alike").groupBy("doc_id", "variant")
            anchors = store(unsure.agg(F.collect_set("span").alias("anchors")))
            suspects = rows.join(
                broadcast_if_small(anchors.drop("anchors")),
                ["doc_id", "variant"],
                "left_semi",
            )
            suspects = suspects.join(anchors, ["doc_id", "variant"])
            windows = store(
                suspects.mapInArrow(
                    self._list_windows, "doc_id long, variant int, span long"
                )
            )
            shared = shared.union(self._shared(windows.withColumn("context", F.lit(0))))
            later = shared.filter("alike AND later").select(*windows.columns)
            repeats = later.union(spans.filter(F.col("span").isNull()).drop("context"))
            return materialize(
                repeats.groupBy("doc_id", "variant").agg(
                    F.collect_set("span").alias("seen")
                )
            )

    @staticmethod
    def _shared(spans: DataFrame) -> DataFrame:
        """The rows whose span several ids hold: ``later`` but for the least id, ``alike`` if all have one context."""
        first = F.min("doc_id")
        alike = F.min("context") == F.max("context")
        holders = aggregate_by_key(
            spans,
            "span",
            F.when(first < F.max("doc_id"), first).alias("first"),
            alike.alias("alike"),
        )
        shared = spans.drop("context").join(holders.filter("first IS NOT NULL"), "span")
        return shared.selectExpr(
            "doc_id", "variant", "span", "alike", "doc_id > first AS later"
        )

    def _list_spans(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """A row for each distinct span and anchor of a document, and one with a null span if it repeats itself."""
        for batch in batches:
            keys = batch.drop_columns(["text"])
            for first, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                spans, contexts, again = zip(
                    *map(self._summary, texts.to_pylist()), strict=True
                )
                yield _build_span_batch(keys, first, spans).append_column(
                    "context", pa.array(np.concatenate(contexts))
                )
                repeating = keys.take(first + np.flatnonzero(again))
                nulls = pa.nulls(sum(again), pa.int64())
                yield repeating.append_column("span", nulls).append_column(
                    "context", nulls
                )

    def _list_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """A row for each distinct window of a document that has one of its listed ``anchors``."""
        for batch in batches:
            keys = batch.drop_columns(["text", "anchors"])
            for first, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                listed = []
                for text, wanted in zip(
                    texts.to_pylist(), batch["anchors"][first:], strict=False
                ):
                    windows, anchors = self._windows(
                        list(map(str.split, split_sentences(text)))
                    )
                    listed.append(
                        np.unique(windows[np.isin(anchors, wanted.values.to_numpy())])
                    )
                yield _build_span_batch(keys, first, listed)

    def _summary(self, text: str) -> tuple[np.ndarray, np.ndarray, bool]:
        """A text's distinct spans and anchors, the context of each, and whether the text repeats itself.

        The context of an anchor is the sum of its distinct windows. That of a span is 0.
        """
        words = list(map(str.split, split_sentences(text)))
        all_spans, (all_windows, anchors) = self._spans(words)[2], self._windows(words)
        spans, (windows, places) = np.unique(all_spans), np.unique(
            all_windows, return_index=True
        )
        anchors, groups = np.unique(anchors[places], return_inverse=True)
        contexts = np.zeros(len(anchors) + len(spans), np.int64)
        np.add.at(contexts, groups, windows)
        again = len(spans) < len(all_spans) or len(windows) < len(all_windows)
        return np.concatenate([anchors, spans]), contexts, again

    def _windows(self, words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The hash and the anchor of the window that starts at each word, given the words of each sentence."""
        hashes = _hash_strings(chain.from_iterable(words))
        anchor_words = (self.window_words + 2) // 3
        if len(hashes) < self.window_words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        within = sliding_window_view(
            _hash_ngrams(hashes, anchor_words), self.window_words - anchor_words + 1
        )
        return _hash_ngrams(hashes, self.window_words), within.min(axis=1)

    def _spans(
        self, words: list[list[str]]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first sentence, the end and the hash of each span, in order of position."""
        before = lengths_to_offsets(list(map(len, words)))
        edges = np.arange(len(words) + 1)
        by_both = np.maximum(
            edges + self.sentences, before.searchsorted(before + self.min_words)
        )
        ends = np.minimum(by_both, before.searchsorted(before + self.enough_words))
        by_both = np.minimum(
            edges - self.sentences,
            before.searchsorted(before - self.min_words, "right") - 1,
        )
        starts = np.maximum(
            by_both, before.searchsorted(before - self.enough_words, "right") - 1
        )

        forwards = edges * len(edges) + ends
        backwards = starts * len(edges) + edges
        also_forwards = ends[np.maximum(starts, 0)] == edges
        codes = np.concatenate(
            [forwards[ends < len(edges)], backwards[(starts >= 0) & ~also_forwards]]
        )
        starts, ends = np.divmod(np.sort(codes), len(edges))

        digests = b"".join(map(xxh3_64_digest, map(str.encode, map(" ".join, words))))
        runs = map(
            digests.__getitem__, map(slice, (8 * starts).tolist(), (8 * ends).tolist())
        )
        return (
            starts,
            ends,
            np.frombuffer(b"".join(map(xxh3_64_digest, runs)), np.int64),
        )

    def _without(self, text: str, seen_earlier: np.ndarray) -> dict | None:
        sentences = split_sentences(text)
        words = list(map(str.split, sentences))
        (starts, ends, spans), (windows, anchors) = self._spans(words), self._windows(
            words
        )
        hashes = np.concatenate([spans, windows])
        repeated = np.ones(len(hashes), bool)
        repeated[np.unique(hashes, return_index=True)[1]] = False
        repeated |= np.isin(hashes, seen_earlier)
        repeated[len(spans) :] |= np.isin(anchors, seen_earlier)
        if not repeated.any():
            return None
        before = lengths_to_offsets(list(map(len, words)))
        window_starts = np.arange(len(windows))
        starts = np.concatenate([before[starts], window_starts])
        ends = np.concatenate([before[ends], window_starts + self.window_words])
        edges = before[-1] + 1
        depth = np.cumsum(
            np.bincount(starts[repeated], minlength=edges)
            - np.bincount(ends[repeated], minlength=edges)
        )
        whole_sentences = np.count_nonzero(np.minimum.reduceat(depth[:-1], before[:-1]))
        places = lengths_to_offsets(
            list(
                map(
                    len,
                    chain.from_iterable(map(_WORD_AND_WHITESPACE.findall, sentences)),
                )
            )
        )
        places += len(text) - places[-1]

        kept, cuts, position = [], [], 0
        for start, end in (
            places[np.diff(depth > 0, prepend=False)].reshape(-1, 2).tolist()
        ):
            # Of the gaps before and after the cut, the one with more line breaks stays; at the text's end, the last.
            gap_start = position + len(text[position:start].rstrip())
            gap_after = start + len(text[start:end].rstrip())
            more_breaks = text.count("\n", gap_after, end) > text.count(
                "\n", gap_start, start
            )
            if gap_start > 0 and (more_breaks or end == len(text)):
                start, end = gap_start, gap_after
            kept.append(text[position:start])
            cuts.append({"start": start, "end": end})
            position = end
        return {
            "text": "".join([*kept, text[position:]]),
            "sentences": whole_sentences,
            "cuts": cuts,
        }
