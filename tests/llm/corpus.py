"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
import zlib
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from editatlas.literals import small_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """found score predicted spans kept component_id n_shingles part ids start length count
    matches prompt toxic rank shard block n_docs row signature is_chosen""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "It's  A\x0btest, isn't it?\x1c <|endoftext|>x <|ENDOFTEXT|> 12,345",
    "é ́J̌ ΟΔΟΣ İstanbul 😀 漢字　かな \x00",
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns that collide with internal names."""
    return add_conflicting_columns(
        small_table(spark, rows, "doc_id bigint, text string")
    )


def generate_words(
    seed: int, words: int, syllables: str = "ka lo mi nu pe ra si to vu ze"
) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    ]


def generate_sentence(seed: int, words: int, **kwargs: str) -> str:
    return " ".join(generate_words(seed, words, **kwargs))


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(*name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(*name))


def encode(text: str | None, *name: str) -> list[int]:
    return _tokenizer(*name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(raw: bytes) -> list[int]:
    return np.frombuffer(raw, "<u4").tolist()


def compute_checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def compute_edit_distances(
    pattern: str, text: str, any_start: bool = False
) -> list[int]:
    """Return the last Levenshtein matrix row; ``any_start`` lets a match begin at any offset."""
    row = [0 if any_start else i for i in range(len(text) + 1)]
    for pattern_char in pattern:
        next_row = [row[0] + 1]
        for i, char in enumerate(text):
            next_row.append(
                min(row[i] + (char != pattern_char), row[i + 1] + 1, next_row[i] + 1)
            )
        row = next_row
    return row
