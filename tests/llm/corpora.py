"""Helpers for building small synthetic test corpora."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "size",
    "hash",
    "copies",
    "content",
    "place",
    "score",
    "verdict",
    "_salt",
    "_word",
    "a.b",
]


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame, adding columns with conflicting names and an unhashable map column."""
    column_names = re.findall(r"(\w+) [\w<>]+", schema)
    arrow_table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(column_names)}
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES} | {
        "tags": create_map(lit("k"), lit(1))
    }
    return (
        spark.createDataFrame(arrow_table, schema)
        .repartition(3)
        .withColumns(extra_columns)
    )


def make_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a test DataFrame from ``(doc_id, text)`` tuples (see ``table``)."""
    return table(spark, "doc_id long, text string", rows)


def random_words(rng: Random, count: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def tokenize_words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
