"""Builders for small test corpora. All words and corrupted texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

SYLLABLES = {
    "north": ("th", "wh", "ing", "sh", "ou", "ea", "ly", "ed", "nd"),
    "south": ("ra", "co", "mi", "do", "ña", "que", "ci", "ll", "ez"),
    "east": ("жи", "во", "ст", "ка", "ый", "пр", "ен", "ду"),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "\x00 nul \x1c and \x85 and \xa0 are no separators  ",
    "I'm sure it's they'RE 'll  we've\n\n  said 12,345.6 <|endoftext|> <|endof text|>  ",
    "日本語のテキスト \U0001f600\U0001f469‍\U0001f467 İſK é",
    "a b\n\na b\n \n \na b\r\na b",
    "#*$%&|<> " * 60,
    "x" * 3000,
)


def words(rng: random.Random, n_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate random text with twelve words per line."""
    tokens = words(rng, n_words, language)
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns: str = ""
) -> DataFrame:
    """Build a DataFrame of doc_id, text and `extra_columns`, distributed across several partitions."""
    return make_df(
        spark, f"doc_id long, text string, {extra_columns}".rstrip(", "), rows
    ).repartition(3)


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
