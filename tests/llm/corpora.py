"""Small test corpora. All texts are synthetic, including the corrupted ones."""

import random
import re
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.builders import make_df
from txnrisk.llm.plans import tokenizer_file

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "nul\0byte and no-break spaces\u0085here",
    "Ünïcödé ß İ 日本語のテキスト 👩‍👩‍👧 é �",
    "a<|endoftext|>b <|endoftext|> <s> </s> <unk> ▁ ▁▁x <0x41>",
    "it's  we'll\n\n\nx\ny, z. 3.14 ,a",
    "a" * 3001,
    " " * 1001 + "x",
    "ab " * 2000,
    "same line\n" * 40,
]


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate seeded random text with about ten words per line."""
    rng = random.Random(str(seed))
    separators = " " * 9 + "\n"
    words = (
        f"w{rng.randrange(vocabulary):x}{rng.choice(separators)}"
        for _ in range(num_words)
    )
    return "".join(words).strip()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with three partitions from ``(doc_id, text[, source])`` tuples."""
    return make_df(
        spark, (dict(zip(DOCUMENT_SCHEMA, row)) for row in rows), DOCUMENT_SCHEMA
    ).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, a very long text, duplicate rows and IDs, and null IDs."""
    long_text = generate_text("long", 250_000)
    dup_text = generate_text("twice", 70)
    extra_rows = [
        (-5, long_text),
        (2**62, dup_text),
        (2**62, dup_text),
        (4, "other"),
        (None, dup_text),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows, (None, None)]


def add_dummy_columns(docs: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add dummy columns that the operator under test must ignore without failing."""
    return docs.withColumns(
        {name: lit("extra") for name in names if name not in docs.columns}
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@cache
def library_tokenizer(name: str = BYTE_LEVEL_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


@cache
def library_ids(text: str | None, name: str = BYTE_LEVEL_TOKENIZER) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
