"""Small test corpora and simple reference implementations for computing expected results."""

from __future__ import annotations

import functools
import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from postlens.llm.encoding import resolve_tokenizer_path

# Synthetic edge cases: nulls, duplicates, unusual whitespace, non-Latin scripts, very long texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "One"),
    (9005, "one"),
    (9006, "the same row twice, to the letter"),
    (9006, "the same row twice, to the letter"),
    (9007, "one id, this text"),
    (9007, "one id, quite another text than that"),
    (None, "a row without an id"),
    (None, "the same row twice, to the letter"),
    (-5, "  Leading,  double\u00a0 and\u3000 wide\n  spaces \n"),
    (
        9008,
        "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301 ǅ ß 日本語のテキスト 🙂🙂 \x00 \x1c\x85 x",
    ),
    (
        9009,
        "a  <|endoftext|> b<|startoftext|><|endoftext|>c <|ENDOFTEXT|> it's I'LL 12345",
    ),
    (9010, "1234 ... !!! 5678"),
    (9011, "x" * 6_000),
    (2**40, " ".join(f"Word{i % 977} and{i}." for i in range(12_000))),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "kept score start length ids key row size position chunk node held_out text_hash".split()


def create_documents_df(spark, rows) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    documents_df = spark.createDataFrame(rows, "doc_id long, text string")
    return documents_df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


@functools.cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()
