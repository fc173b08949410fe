"""A persisted Bloom filter over a table's keys that identifies incoming rows that are definitely new.

The filter is register-blocked (Putze, Sanders and Singler, 2007): a key sets a few bits within a single
64-bit word. The words are rows of a table, so the filter is built by an aggregation and probed by an equi-join,
and never has to fit in one machine's memory.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerload.sources import files

# A word and its index take 16 bytes uncompressed, so 3.2 bytes per key, for a false positive rate of about 1%.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 6
_MIN_WORDS = 4096


@dataclass(frozen=True)
class KeySummary:
    """A Bloom filter stored in ``folder``. ``key_types`` maps each key column to the type that it was hashed as."""

    spark: SparkSession
    folder: str
    key_types: dict[str, str]
    words: int

    @classmethod
    def build(cls, df: DataFrame, key: Sequence[str], folder: str) -> KeySummary:
        """Build a Bloom filter over the keys of ``df`` and write it to a new folder."""
        num_words = max(_MIN_WORDS, math.ceil(df.count() / _KEYS_PER_WORD))
        summary = cls(df.sparkSession, folder, dict(df.select(*key).dtypes), num_words)
        words_df = df.groupBy(summary._word_no().alias("word_no")).agg(
            F.bit_or(summary._mask()).alias("word_bits")
        )
        words_df.write.parquet(f"{folder}/words")
        settings = json.dumps({"key_types": summary.key_types, "words": num_words})
        files.create_text_atomically(summary.spark, folder, "settings.json", settings)
        return summary

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KeySummary:
        return cls(
            spark,
            folder,
            **json.loads(files.read_text(spark, f"{folder}/settings.json")),
        )

    def _hash(self, seed: int) -> Column:
        return F.xxhash64(
            F.lit(seed),
            *(F.col(name).cast(dtype) for name, dtype in self.key_types.items()),
        )

    def _word_no(self) -> Column:
        return F.pmod(self._hash(0), F.lit(self.words))

    def _mask(self) -> Column:
        digest = self._hash(1)
        one = F.lit(1).cast("bigint")
        positions = (
            F.shiftright(digest, 6 * n).bitwiseAND(63).cast("int")
            for n in range(_BITS_PER_KEY)
        )
        return reduce(
            Column.bitwiseOR,
            (F.call_function("shiftleft", one, position) for position in positions),
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Add ``maybe_known``: true for every key in the filter and for about 1% of all others (false positives)."""
        words_df = self.spark.read.schema("word_no bigint, word_bits bigint").parquet(
            f"{self.folder}/words"
        )
        probed = df.join(words_df, self._word_no() == F.col("word_no"), "left")
        unset_bits = self._mask().bitwiseAND(F.bitwise_not("word_bits"))
        return probed.select(*df.columns, unset_bits.eqNullSafe(0).alias("maybe_known"))
