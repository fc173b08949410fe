"""Ready-to-run jobs that apply each corpus operator to full tables in a Parquet folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerload.llm.language import LanguageModel
from layerload.llm.licenses import LicenseScanner
from layerload.llm.mixing import SourceMixer, cyclic_weights
from layerload.llm.near_duplicates import NearDuplicateDetector
from layerload.llm.neighbours import TreeIndex
from layerload.llm.packing import MixturePacker
from layerload.llm.quality import QualityFilter
from layerload.llm.sentence_spans import SpanDeduplicator
from layerload.llm.sharding import assign_shards, with_shard
from layerload.llm.token_files import read_token_files, write_token_files
from layerload.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from layerload.operators.sizing import repartition_small_input
from layerload.session import create_scratch_folder
from layerload.sources.parquet_folder import ParquetFolder

SOURCE_WEIGHTS = (5, 2, 1)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(ParquetFolder(spark, data_dir).table("documents"))


def create_packing_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentEncoder:
    return DocumentEncoder(
        spark, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )


def checksum_pieces(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with their CRC32 checksum."""
    doc_id, *other_keys = (
        F.col("key")[name].alias(name) for name in pieces.schema["key"].dataType.names
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        doc_id,
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        *other_keys,
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document or earlier in the same document."""
    return SpanDeduplicator().deduplicate(
        documents(spark, data_dir).select("doc_id", "text")
    )


def store_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, token count and checksum."""
    output_dir = create_scratch_folder(spark)
    encoder = DocumentEncoder(
        spark, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    write_token_files(documents(spark, data_dir), output_dir, encoder)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with cyclic source weights 5, 2, 1."""
    plan = SourceMixer(cyclic_weights(SOURCE_WEIGHTS)).plan(documents(spark, data_dir))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's shard and slot, its shard after adding one more, and its record size and checksum."""
    docs = with_shard(
        documents(spark, data_dir).select("doc_id", "text"),
        shards + 1,
        name="grown_shard",
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(docs, shards, spread_by=["text"]).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and ``kept`` flag, with per-language cutoffs certified on ``labels``."""
    assessed = QualityFilter().assess(
        documents(spark, data_dir), ParquetFolder(spark, data_dir).table("labels")
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assessed.select(
        "doc_id",
        *stat_cols,
        "base_failed",
        "kept",
        "severity",
        "worst_rule",
        "cutoff",
        "guarantee",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the canonical document."""
    clusters = NearDuplicateDetector().classes(documents(spark, data_dir))
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences that each match the corpus's source mix, and return the pieces."""
    return checksum_pieces(
        MixturePacker(create_packing_encoder(spark, tokenizer_dir)).pieces(
            documents(spark, data_dir)
        )
    )


def find_nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = ParquetFolder(spark, data_dir).table("embeddings")
    index = TreeIndex(vectors)
    calibration = index.calibrate(k, recall)
    matches = index.search(
        vectors.filter(F.col("vec_id") % 100 == 0), k, calibration.visits
    )
    return matches.withColumn("calibrated_recall", F.lit(calibration.recall))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    scanned = LicenseScanner().scan(documents(spark, data_dir))
    licenses = F.col("matches.license").alias("licenses")
    return scanned.select(
        "doc_id", (F.size("matches") > 0).alias("has_license"), licenses, "matches"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's languages, with a third of the documents marked as held out from training."""
    docs = documents(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    )
    predictions = LanguageModel.train(docs.filter(~F.col("held_out"))).identify(docs)
    predicted_lang = F.col("language.lang").alias("lang_pred")
    return predictions.select(
        "doc_id", "held_out", predicted_lang, "language.score", "language.mixture"
    )
