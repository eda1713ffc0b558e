"""Synthetic texts and DataFrame helpers shared by the corpus tests."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.sources.tables import create_small_table

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = "_key _salt a.b blocks count Document found keep_bitmap key node round_trip stays verdict".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "\t tabs\x0b and\x0c returns\r\n \r",
    "NUL\x00inside, no\xa0break, \x1c\x85  separators",
    "İstanbul ΟΔΟΣ Straße é ﬁn",
    "日本語の文章です。 😀👍🏽 𝒳",
    "1234 5,6 !!! ###",
]


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate space-separated random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` of its words replaced by random ones."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_replacements):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' intermediate columns."""
    return (
        create_small_table(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
    )


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return table(spark, list(enumerate(texts)))


def in_id_order(frame: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(frame.collect(), key=lambda row: row.doc_id)


def extra_columns_unchanged(rows: Sequence) -> bool:
    """Return whether every column in ``CONFLICTING_COLUMNS`` still has its original value."""
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
