"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples. Missing trailing values are null."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str) -> str:
    return text.encode().lower().decode()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne tu ra so vi pe du"
) -> str:
    """Generate text from random synthetic words, with no long repeated phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Covers nulls in every column; empty, blank and very long texts; unusual characters; and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "xx", "a"),
    (1, generate_text(1, 80), "xx", "a"),
    (2, generate_text(1, 80), "xx", "b"),
    (3, None, "xx", "b"),
    (4, "", None, None),
    (5, " \t\r\n\v\f ", "yy", ""),
    (6, generate_text(6, 70_000), "xx", "a"),
    (7, "x" * 30_000, "yy", "c"),
    (8, "Ünï\u00a0cödé İSTANBUL ΟΔΟΣ 漢字 🙂 a\0b \u0085\u2028 e\u0301", "yy", "é"),
    (9, generate_text(9, 60, "zw br gh ql"), "yy", None),
    (9, generate_text(10, 60, "zw br gh ql"), "yy", "c"),
    (None, generate_text(11, 60), "xx", "a"),
    (None, None, None, None),
    (-(2**63), "one", "xx", "a"),
]
