"""Small test corpora. All texts, languages and insults are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.rows import create_df

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "no", "ri", "sa"],
    "bb": ["zür", "sch", "ein", "pfä", "ung", "och"],
    "cc": ["жи", "во", "на", "при", "сто", "ла"],
}
INSULT_STEMS = ["grubnax", "florpek"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "  12 + 34 = 46 ?! ",
    "É\u00a0é \u2003wide\x1fspaces\x00 and 🐌🐌\n\nİß",
    "x" * 70_000,
    "é" * 3_000,
]


def random_text(rng: random.Random, lang: str, num_words: int) -> str:
    """Generate random text with punctuation and line breaks in one of the synthetic languages."""
    parts = []
    for _ in range(num_words):
        parts.append("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))))
        parts.append(rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0])
    return "".join(parts[:-1])


def with_insults(rng: random.Random, text: str, endings: str = "aeiou") -> str:
    words = text.split(" ")
    for _ in range(2):
        words.insert(
            rng.randint(0, len(words)), rng.choice(INSULT_STEMS) + rng.choice(endings)
        )
    return " ".join(words)


def make_docs_df(spark, texts, ids=None) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame, numbering rows from 0 unless ``ids`` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return create_df(spark, rows, "doc_id bigint, text string").coalesce(2)


def edge_case_rows(long_text: str) -> list[tuple]:
    """Return ``(doc_id, text)`` rows that cover edge cases.

    Includes unusual and long texts, a duplicate row, a duplicate ID and a null ID.
    """
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text]))
    return [*rows, rows[3], (4, "same id, other text"), (None, "no id at all")]


def with_clashing_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in [*col_names, "odd.na`me"])
    )


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
