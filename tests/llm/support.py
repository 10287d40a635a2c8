"""Synthetic text and DataFrame helpers for testing the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Each synthetic language has its own set of syllables.
SYLLABLES = {
    "aa": "ta ki no ru me sa lo ni pa te".split(),
    "bb": "sch ein ung ber ach ö ver ge keit zu".split(),
    "cc": "the ing and er wh on st ly re ou".split(),
    "dd": "при ве то ка ми ну да ло ст ры".split(),
}


def words(rng: Random, word_count: int, language: str = "aa") -> list[str]:
    """Generate random words of one to four syllables."""
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_text(rng: Random, word_count: int, language: str = "aa") -> str:
    """Generate a string of ``word_count`` space-separated random words."""
    return " ".join(words(rng, word_count, language))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add columns that could collide with an operator's own, each set to its column name."""
    return df.withColumns(
        {name: F.lit(name) for name in [*names, "row", "dotted.name"]}
    )


def collect_ordered_by_id(df: DataFrame, column: str, key: str = "doc_id") -> list:
    """Collect the values of ``column``, sorted by ``key``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[key])]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
