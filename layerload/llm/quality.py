"""Quality filtering with cutoffs calibrated on labels to bound the false rejection rate. Uses only built-in functions.

Each rule has a conventional limit. A document's severity is its highest ratio of a rule's metric to that limit, so one
cutoff per stratum scales all rules together, and the guarantee covers them jointly. Nothing is fitted on the labels
beforehand, so all of them serve as holdout data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerload.llm.frames import split_words
from layerload.llm.risk_control import select_certified_cutoffs
from layerload.session import materialize


class QualityRule(NamedTuple):
    """A ratio of two document statistics, and the limit above which a document is usually considered low quality."""

    part: str
    whole: str
    limit: float


RULES = {
    "symbols": QualityRule("n_symbols", "n_words", 0.1),
    "capitals": QualityRule("n_capitals", "word_chars", 0.2),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", 0.3),
    "repetition": QualityRule("n_repeat_words", "n_words", 0.3),
    "long_words": QualityRule("word_chars", "n_words", 10.0),
}

# Candidate cutoffs range from 0.5x to 16x the conventional limits.
SEVERITY_CUTOFFS = tuple(2 ** (step / 4) for step in range(-4, 17))

_BLANK_LINE = r"(?dm)^[ \t\x0B-\x0D]++$"


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    num_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted_words = [
        F.slice(words, start, num_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    return F.sort_array(
        F.arrays_zip(
            *shifted_words,
            F.slice(F.sequence(F.lit(0), num_trigrams), 1, num_trigrams).alias("at"),
        )
    )


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def equals_next(trigram: Column, idx: Column) -> Column:
        next_trigram = F.get(trigrams, idx + 1)
        return (
            (trigram["c"] == next_trigram["c"])
            & (trigram["b"] == next_trigram["b"])
            & (trigram["a"] == next_trigram["a"])
        )

    def get_word_positions(idx: Column) -> Column:
        return F.array(
            *(
                trigrams[idx + pair_offset]["at"] + word_offset
                for pair_offset in (0, 1)
                for word_offset in (0, 1, 2)
            )
        )

    duplicate_idx = F.filter(
        F.sequence(F.lit(0), F.size(trigrams)),
        lambda idx: equals_next(F.get(trigrams, idx), idx),
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_idx, get_word_positions)))
    )


def compute_text_statistics(
    docs: DataFrame, text_col: str, passthrough_cols: Mapping[str, Column]
) -> DataFrame:
    """Return ``passthrough_cols`` and exact counts over each full text (all 0 for null), without a shuffle.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, ``n_dup_lines`` non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` words covered by a repeated trigram.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(F.col("triples")),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return (
        docs.select(
            *(expr.alias(name) for name, expr in passthrough_cols.items()),
            F.coalesce(text_col, F.lit("")).alias("text"),
        )
        .withColumn("words", split_words(text))
        .withColumn("triples", _sorted_trigrams(words))
        .withColumn(
            "lines",
            F.array_remove(F.split(F.regexp_replace(text, _BLANK_LINE, ""), "\n"), ""),
        )
        .select(
            *passthrough_cols,
            *(expr.cast("long").alias(name) for name, expr in counts.items()),
        )
    )


@dataclass(frozen=True)
class QualityFilter:
    """Filters documents with two fixed base rules, then with ``rules`` at cutoffs certified per stratum.

    The base rules reject documents with fewer than ``min_words`` words, or more than ``max_repeat_percent`` of their
    words in repeated trigrams. Among clean documents that pass them, the false rejection rate is at most ``risk`` in
    all strata simultaneously with probability ``confidence``, provided the labelled documents are a random sample.
    See ``select_certified_cutoffs`` for ``pool_sparse``.
    """

    stratum: str = "lang"
    risk: float = 0.05
    confidence: float = 0.95
    pool_sparse: bool = True
    min_words: int = 50
    max_repeat_percent: int = 50
    rules: Mapping[str, QualityRule] = field(default_factory=RULES.copy)
    candidates: Sequence[float] = SEVERITY_CUTOFFS
    doc_id: str = "doc_id"
    text: str = "text"
    label: str = "quality"

    def assess(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return one row per row of ``docs``: ``doc_id``, ``stratum``, text statistics, ``base_failed``, ``severity``,
        ``worst_rule``, the stratum's ``cutoff`` and ``guarantee``, and ``kept``.

        ``labels`` holds the id and the label, 1 for clean and 0 for bad. Null labels and null ids are ignored; an id
        with conflicting labels counts as clean, and a duplicate id counts once per stratum, at its highest severity.
        A null or empty text fails the base rules. Null is a valid stratum. If no cutoff is certified, for example when
        there are no labels, only the base rules apply. A document whose severity equals the cutoff is kept. Empty input
        returns no rows, and other columns are ignored.
        """
        scored = materialize(self._scored(docs))
        doc_labels = labels.groupBy(F.col(self.doc_id).alias("doc_id")).agg(
            F.max(F.col(self.label) == 1).alias("clean")
        )
        holdout = (
            scored.filter(~F.col("base_failed"))
            .join(doc_labels.dropna(), "doc_id")
            .groupBy("doc_id", "stratum", "clean")
            .agg(F.max("severity").alias("severity"))
        )
        cutoffs = select_certified_cutoffs(
            holdout, self.candidates, self.risk, self.confidence, self.pool_sparse
        )
        cutoffs = materialize(
            cutoffs.select(F.col("stratum").alias("certified"), "cutoff", "guarantee")
        )
        exceeds_cutoff = F.coalesce(F.col("severity") > F.col("cutoff"), F.lit(False))
        joined = scored.join(
            cutoffs, F.col("stratum").eqNullSafe(F.col("certified")), "left"
        )
        return joined.drop("certified").withColumn(
            "kept", ~F.col("base_failed") & ~exceeds_cutoff
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        statistics = compute_text_statistics(
            docs,
            self.text,
            {"doc_id": F.col(self.doc_id), "stratum": F.col(self.stratum)},
        )
        n_words = F.col("n_words")
        n_repeat_words = F.col("n_repeat_words")

        def score_rule(name: str, rule: QualityRule) -> Column:
            ratio = F.col(rule.part) / F.greatest(rule.whole, F.lit(1))
            return F.struct(
                (ratio / rule.limit).alias("severity"), F.lit(name).alias("rule")
            )

        worst_score = F.array_max(
            F.array(*(score_rule(name, rule) for name, rule in self.rules.items()))
        )
        base_failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        return statistics.withColumns(
            {
                "base_failed": base_failed,
                "severity": worst_score["severity"],
                "worst_rule": worst_score["rule"],
            }
        )
