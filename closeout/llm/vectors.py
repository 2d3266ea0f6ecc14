"""Embedding helpers for Spark columns and NumPy matrices, with exact inner products for integer embeddings."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform, when
from pyspark.sql.types import IntegralType

from closeout.llm.batches import positions_in_runs

_LONG = np.iinfo(np.int64)


def is_finite_vector(vector: Column) -> Column:
    """Return whether every component is non-null and finite, or null for a null vector."""
    return forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


def score_type(*dfs: DataFrame) -> str:
    """Return ``long`` if every DataFrame's ``embedding`` has integer elements, otherwise ``double``."""
    element_types = (df.schema["embedding"].dataType.elementType for df in dfs)
    return (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest, or padded or truncated to ``width`` if given."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)), values.dtype)
    matrix[np.repeat(np.arange(len(lengths)), lengths), positions_in_runs(lengths)] = (
        values
    )
    return matrix[:, :width]


def iter_inner_products(
    queries: np.ndarray, vectors: np.ndarray, batch_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start index and scores of each batch of queries, computed in the fastest exact dtype."""
    width = min(queries.shape[1], vectors.shape[1])
    result_dtype = queries.dtype
    score_bound = width * np.prod(
        [np.abs(matrix.astype(float)).max(initial=0) for matrix in (queries, vectors)]
    )
    dtype = (
        float
        if result_dtype == float or score_bound < 2**53
        else np.int64 if score_bound < 2**62 else object
    )
    queries, vectors = queries[:, :width].astype(dtype), vectors[:, :width].astype(
        dtype
    )
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ vectors.T
        yield start, (
            scores.clip(_LONG.min, _LONG.max) if dtype is object else scores
        ).astype(result_dtype)
