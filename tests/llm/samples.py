"""Small synthetic tables for testing the text operators."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.llm.corpus import DOCUMENTS_SCHEMA, WORD_PATTERN
from halfstar.sources.tables import create_local_table

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row row_id kept key bucket n count size spans start end rest content position rank component counts failed_rules "
    "queue shard draw ids host wrapper message lines score _salt "
    "terms block weight target cut source_key epoch code error"
).split()

# Null, empty and whitespace-only text, a null id, a duplicate row, and two texts with the same id.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t"),
    (None, "no id"),
    *[(904, "twice")] * 2,
    (905, "a"),
    (905, "b"),
]

SYLLABLES = ["ka", "lo", "mi", "ré", "sun", "tor", "vi", "ße", "na", "pel"]


def documents(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` tuples, adding columns with colliding names."""
    full_rows = [
        (
            doc_id,
            text,
            None,
            source[0] if source else None,
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return add_colliding_columns(
        create_local_table(spark, full_rows, DOCUMENTS_SCHEMA).repartition(n_partitions)
    )


def add_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(WORD_PATTERN, text.encode().lower().decode() if lower else text)


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic text from synthetic words mixed with English stop words."""
    rng = random.Random(repr(seed))

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)
