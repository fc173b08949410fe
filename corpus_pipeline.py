"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. Results are materialized as Parquet between stages, so losing an executor never forces
an earlier stage to be recomputed. Every stage accepts an empty table, and texts of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerload.llm.language import LanguageModel
from layerload.llm.mixing import SourceMixer, cyclic_weights
from layerload.llm.near_duplicates import NearDuplicateDetector
from layerload.llm.packing import MixturePacker
from layerload.llm.queries import (
    SOURCE_WEIGHTS,
    documents,
    create_packing_encoder,
    checksum_pieces,
)
from layerload.llm.sentence_spans import SpanDeduplicator
from layerload.session import materialize

# Low enough to keep a document that is split evenly between two known languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop documents whose language is not identified.

    Null texts and texts without letters are dropped; a null label alone does not exclude a document. If no document
    is labeled there is no training data, and every text that contains a letter is kept.
    """
    model = LanguageModel.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return model.keep_identified(docs, MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Rows with no id or no words are kept."""
    return NearDuplicateDetector().keep_one(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, drop the documents that contained nothing else, and recompute ``n_chars``.

    Null and empty texts, and rows without an id, pass through unchanged.
    """
    return (
        SpanDeduplicator()
        .clean(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to cyclic source weights of 5, 2, 1, emitting each document up to three times with its original id.

    A null source is treated as a separate source, and texts without words are excluded.
    """
    return SourceMixer(cyclic_weights(SOURCE_WEIGHTS)).mix(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences that each preserve the source mixture. A null text encodes as just the EOS token.

    Rows that share an id get a zero-based ``copy`` index, which also spreads them across the training run.
    """
    return checksum_pieces(
        MixturePacker(create_packing_encoder(spark), copy="copy").pieces(docs)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
