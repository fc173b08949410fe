"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import struct
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

from layerload.llm.tokenizing import get_tokenizer_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "before_stripe",
        "stripe",
        "shard",
        "slot",
        "unit",
        "copies",
        "size",
        "holder",
        "seen",
        "rewritten",
        "decided",
    ),
    *(
        "bag",
        "class_id",
        "language",
        "score",
        "key",
        "ids",
        "start",
        "row",
        "words",
        "kept",
        "quality",
        "rows",
        "name",
    ),
    *("variant", "content", "count", "copy", "earlier", "repeat", "place", "leader"),
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "\t \r\n\x0b\x0c",
        "a",
        "12 34",
        "?!",
        "\x00",
        "two  spaces ",
        " \xa0 x  y 　z",
    ),
    *(
        "it's  they'll 'd ' s",
        "名前は 何ですか。 はい。",
        "🎬 🎬🎬",
        "Zoë ̈a ΟΔΟΣ İstanbul",
        "a\r\nb\n \nc",
    ),
    "before <|endoftext|> after<|startoftext|>",
]


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def generate_text(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate `count` random words in sentences of about eight words each."""
    separators = [". " if rng.random() < 1 / 8 else " " for _ in range(count - 1)]
    return "".join(
        word + sep
        for word, sep in zip(
            words(rng, count, alphabet), [*separators, "."], strict=True
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, partitions: int = 3):
    """Create a DataFrame from (doc_id, text, lang, source) tuples; lang and source are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENT_SCHEMA,
    )
    return spark.createDataFrame(table).repartition(partitions)


def add_conflicting_columns(docs_df):
    return docs_df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
