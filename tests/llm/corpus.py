"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plylake.sources.tables import from_records

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    row _salt counts origin limits kept shard slot serial block digest dropped kept_text n_dropped
    leaks key form component_id n_shingles label score start length ids candidates spans licenses
    payload refers_to check date row_number _place
""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts (using the index as ID) or tuples of leading fields."""
    tuples = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        dict(zip(("doc_id", "text", "lang", "source"), row, strict=False))
        | {"n_chars": None if row[1] is None else len(row[1])}
        for row in tuples
    ]
    return from_records(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert set(map(tuple, result_df.select(*CONFLICTING_COLUMNS).collect())) == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    }


def random_text(num_words: int, seed: object) -> str:
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)
