"""Small DataFrames built from driver-side values, such as run totals or a fitted model."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a single-partition DataFrame from the given rows, filling missing fields with null.

    Unlike ``createDataFrame``, this does not start Python workers on the executors.
    """
    rows_json = json.dumps(list(rows), default=lambda dt: dt.isoformat())
    parsed = from_json(lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))
