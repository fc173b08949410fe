"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, TACL 2014).

Each language is modelled as a distribution over hashed byte 4-grams, counted over all training text. A document is a
sequence of short monolingual segments whose languages are sampled from per-document mixture proportions, which are
estimated by expectation-maximisation (EM). Starting from the best single language, others are added greedily as long
as they improve the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerload.llm.frames import unique_column_name
from layerload.llm.tasks import (
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    ship_package,
    iter_text_chunks,
)

UNDETERMINED = "und"

# The model is broadcast and takes 0.5 MB per language, regardless of corpus size.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17

_ORDER = 4
_NGRAMS_PER_SEGMENT = 32
_EM_STEPS, _EM_TOLERANCE = 50, 1e-3
_CHUNK_BYTES = 1 << 18

# Interpolation weight of the shared background distribution, so that an unseen n-gram favours no language.
_SMOOTHING = 0.03

# Prior for an unknown language, which is modelled as a uniform distribution over buckets.
_UNKNOWN_PRIOR = 0.01

# Preserve lowercase ASCII letters and non-ASCII bytes; map all other bytes to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).islower() else 0x20 for byte in range(256)
)

_PROPORTION_TYPE = pa.struct([("lang", pa.string()), ("proportion", pa.float64())])
_RESULT_SCHEMA = (
    "lang string, score double, mixture array<struct<lang: string, proportion: double>>"
)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of n-gram hash buckets and each text's offsets. Every text has at least one n-gram."""
    padding = " " * (_ORDER - 1)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(padding, pc.utf8_lower(texts).cast(pa.string()), "")
    )
    data = np.frombuffer(data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8)
    keep_mask = data != 0x20
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1, None] + np.arange(len(padding))] = True
    normalized = data[keep_mask].tobytes() + padding.encode()
    ngrams = np.ndarray(len(normalized) - len(padding), "<u4", normalized, strides=1)
    buckets = (ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), offsets - np.flatnonzero(~keep_mask).searchsorted(
        offsets
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for _, texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["language"], language)),
                4 * _CHUNK_BYTES,
            ):
                counts[language] += np.bincount(
                    _hash_ngrams(texts)[0], minlength=1 << _BUCKET_BITS
                )
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "cell": (language << _BUCKET_BITS) + nonzero_buckets,
                "count": bucket_counts[nonzero_buckets],
            }
        )


def estimate_proportions(
    likelihoods: np.ndarray, segment_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate mixture proportions for a batch of documents, running EM on each until it converges.

    ``likelihoods`` has shape (languages, segments), ``segment_counts`` holds the number of segments per document, and
    ``language_mask`` marks the allowed languages, with shape (languages, documents). Returns the proportions, with the
    same shape as ``language_mask``, and each document's log-likelihood.
    """
    proportions = language_mask / language_mask.sum(axis=0)
    active_docs = np.arange(len(segment_counts))
    active_likelihoods = likelihoods
    for _ in range(_EM_STEPS):
        sizes = segment_counts[active_docs]
        responsibilities = (
            np.repeat(proportions[:, active_docs], sizes, axis=1) * active_likelihoods
        )
        responsibilities /= responsibilities.sum(axis=0)
        updated = (
            np.add.reduceat(responsibilities, lengths_to_offsets(sizes)[:-1], axis=1)
            / sizes
        )
        unconverged = (
            np.abs(updated - proportions[:, active_docs]).max(axis=0) > _EM_TOLERANCE
        )
        proportions[:, active_docs] = updated
        if not unconverged.any():
            break
        active_docs = active_docs[unconverged]
        active_likelihoods = active_likelihoods.compress(
            np.repeat(unconverged, sizes), axis=1
        )
    mixture_likelihoods = (
        np.repeat(proportions, segment_counts, axis=1) * likelihoods
    ).sum(axis=0)
    return proportions, np.add.reduceat(
        np.log(mixture_likelihoods), lengths_to_offsets(segment_counts)[:-1]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A byte n-gram model for language identification.

    ``log_likelihoods`` has shape (languages, n-gram buckets). ``log_priors`` holds the log of each language's fraction
    of the training text.
    """

    languages: list[str]
    log_likelihoods: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, *, text: str = "text", label: str = "lang"
    ) -> LanguageModel:
        """Train on the full text of every labelled document that contains a letter. Rows are not deduplicated."""
        ship_package(docs.sparkSession)
        training_df = docs.select(
            F.col(label).cast("string").alias("label"), F.col(text).alias("text")
        )
        label_rows = (
            training_df.select("label")
            .dropna()
            .distinct()
            .orderBy("label")
            .take(MAX_LANGUAGES + 1)
        )
        if len(label_rows) > MAX_LANGUAGES:
            raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
        languages = [row.label for row in label_rows]
        label_index = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("label")) - 1
        )
        indexed_df = (
            training_df.dropna()
            .filter(F.col("text").rlike(r"\p{L}"))
            .select(label_index.alias("language"), "text")
        )
        cell_counts = (
            indexed_df.mapInArrow(_count_ngrams, "cell long, count long")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )

        counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
        counts.ravel()[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
        observed_indices = np.flatnonzero(counts.any(axis=1))
        totals = counts[observed_indices].sum(axis=1)
        ngram_probs = counts[observed_indices] / totals[:, None]
        background_probs = (ngram_probs.sum(axis=0) + 0.5**_BUCKET_BITS) / (
            len(ngram_probs) + 1
        )
        log_likelihoods = np.log(
            (1 - _SMOOTHING) * ngram_probs + _SMOOTHING * background_probs
        ).astype(np.float32)
        return cls(
            [languages[index] for index in observed_indices],
            log_likelihoods,
            np.log(totals / totals.sum()),
        )

    def identify(
        self,
        docs: DataFrame,
        *,
        text: str = "text",
        name: str = "language",
        penalty: float = 20.0,
    ) -> DataFrame:
        """Add or replace the struct column ``name`` with the languages detected in each full text, without a shuffle.

        ``mixture`` lists the selected languages by descending proportion and ``lang`` is the top one. ``score`` is its
        proportion times the mixture's posterior probability relative to the excluded languages and an unknown one.
        Each additional language is penalised by ``penalty`` nats, half the log of the segment count (BIC), and its
        negative log prior.

        Texts that are null or contain no letters get "und", score 0 and an empty mixture, as do all texts if the model
        has no languages. Ties are broken by language sort order. Results depend only on the text, and empty input
        yields empty output.
        """
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf(_RESULT_SCHEMA)
        def infer(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks(texts, _CHUNK_BYTES)
            return pa.concat_arrays(
                [broadcast_model.value._infer(chunk, penalty) for _, chunk in chunks]
            )

        return docs.withColumn(name, infer(text))

    def keep_identified(
        self, docs: DataFrame, min_score: float, *, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score above ``min_score``, unchanged. Rows with no detected language are dropped."""
        language_col = unique_column_name(docs, "language")
        return (
            self.identify(docs, text=text, name=language_col)
            .filter(F.col(language_col)["score"] > min_score)
            .drop(language_col)
        )

    def _infer(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        proportions, scores = (
            self._mixtures(texts, penalty)
            if self.languages
            else (np.zeros((1, len(texts))), 0.0)
        )
        is_identifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        order = np.argsort(-proportions.T, axis=1, kind="stable")
        sorted_proportions = np.take_along_axis(proportions.T, order, axis=1)
        in_mixture = (sorted_proportions > 0) & is_identifiable[:, None]
        labels = pa.array([*self.languages, UNDETERMINED])
        components = pa.StructArray.from_arrays(
            [labels.take(order[in_mixture]), sorted_proportions[in_mixture]],
            fields=list(_PROPORTION_TYPE),
        )
        mixtures = pa.ListArray.from_arrays(
            lengths_to_offsets(in_mixture.sum(axis=1)), components
        )
        top_languages = labels.take(
            np.where(is_identifiable, order[:, 0], len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [top_languages, scores * is_identifiable, mixtures],
            ["lang", "score", "mixture"],
        )

    def _mixtures(
        self, texts: pa.Array, penalty: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mixture proportions, with shape (languages, texts), and each text's score."""
        buckets, offsets = _hash_ngrams(texts)
        segment_counts = -(-np.diff(offsets) // _NGRAMS_PER_SEGMENT)
        first_segments = lengths_to_offsets(segment_counts)[:-1]
        doc_indices = np.arange(len(texts))
        segment_starts = (
            np.repeat(offsets[:-1], segment_counts)
            + concat_ranges(0, segment_counts) * _NGRAMS_PER_SEGMENT
        )
        # Divide by the n-gram order because overlapping n-grams count every byte n times.
        segment_log_probs = (
            np.array(
                [
                    np.add.reduceat(log_probs.take(buckets), segment_starts)
                    for log_probs in self.log_likelihoods
                ],
                np.float64,
            )
            / _ORDER
        )
        uniform_log_probs = np.diff(offsets) * np.log(0.5**_BUCKET_BITS) / _ORDER
        unknown_scores = (
            np.log(_UNKNOWN_PRIOR)
            + uniform_log_probs
            - np.add.reduceat(segment_log_probs.max(axis=0), first_segments)
        )
        segment_log_probs -= segment_log_probs.max(axis=0)
        likelihoods = np.exp(segment_log_probs)
        monolingual_scores = (
            np.add.reduceat(segment_log_probs, first_segments, axis=1)
            + self.log_priors[:, None]
        )

        proportions = np.zeros_like(monolingual_scores)
        best_scores = monolingual_scores.max(axis=0)
        proportions[monolingual_scores.argmax(axis=0), doc_indices] = 1
        full_proportions, _ = estimate_proportions(
            likelihoods, segment_counts, np.ones_like(monolingual_scores, bool)
        )
        active_docs = doc_indices
        for num_added in range(1, len(self.languages)):
            language_mask = proportions[:, active_docs] > 0
            sizes = segment_counts[active_docs]
            language_mask[
                np.where(language_mask, -1, full_proportions[:, active_docs]).argmax(
                    axis=0
                ),
                np.arange(len(active_docs)),
            ] = True
            candidate_proportions, candidate_scores = estimate_proportions(
                likelihoods.take(
                    concat_ranges(first_segments[active_docs], sizes), axis=1
                ),
                sizes,
                language_mask,
            )
            candidate_scores += self.log_priors @ language_mask - num_added * (
                penalty + np.log(sizes) / 2
            )
            improved = candidate_scores > best_scores[active_docs]
            active_docs = active_docs[improved]
            proportions[:, active_docs], best_scores[active_docs] = (
                candidate_proportions[:, improved],
                candidate_scores[improved],
            )
            if not len(active_docs):
                break

        excluded_scores = np.logaddexp.reduce(
            [unknown_scores, *np.where(proportions > 0, -np.inf, monolingual_scores)],
            axis=0,
        )
        return proportions, np.minimum(
            proportions.max(axis=0)
            * np.exp(best_scores - np.logaddexp(best_scores, excluded_scores)),
            1.0,
        )
