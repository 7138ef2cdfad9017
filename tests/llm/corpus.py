"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Input column names that could collide with an operator's internal columns.
CONFLICTING_COLUMN_NAMES = "id row doc runs ids key content size score language secrets range run n start sketch _salt".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12345 !!! ???",
    "It's  two spaces\t\ttabs \n \n lines\r\n and,commas. Stops... we'll they'RE",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul ǅ ﬁ é ́ a  b  c　 d\u0085 e\x1c f\x00 g",
    "漢字 かな カナ 한글 한 עברית हिन्दी 🙂👍🏽 \U0001d518 ﻿",
    "before<|endoftext|>after <|endoftext|> <|startoftext|>. <|ENDOFTEXT|> <|endoftext",
    "a" * 3001 + " " + "ab" * 500 + "!" * 700,
]


def random_text(num_words: int, seed: int, alphabet: str = "abcdefghilmnoprstu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a `doc_id, text` DataFrame with extra columns to expose name collisions and unsupported types."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string").repartition(
        partitions
    )
    extra_columns = {
        name: lit(None).cast("string") for name in CONFLICTING_COLUMN_NAMES
    }
    return df.withColumns(
        {**extra_columns, "tags.by name": create_map(lit("k"), lit(1))}
    )


def edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(long_text_words, 1)]))
    return [*rows, rows[5], (3, "another text"), (None, "no id")]
