"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import make_df

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ré ün".split()

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "id group members salt size count row rank score label language place offset taken spans bucket component shard"


def words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words in which no 5-gram is likely to repeat."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_prose(rng: random.Random, num_words: int) -> str:
    """Generate random sentences totalling roughly ``num_words`` words."""
    return " ".join(
        " ".join(words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(num_words // 10)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, using a map type that Spark cannot compare."""
    return df.withColumns(
        {
            name: F.create_map(F.lit(name), F.lit(1))
            for name in INTERNAL_COLUMN_NAMES.split()
        }
    )


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids from 0 and extra columns that collide with internal names."""
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))
    )
