"""Helpers for running NumPy code on size-bounded slices of Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from closeout.sources.folders import Folder
from closeout.sources.scratch import create_temp_folder

# Intermediate arrays are tens of times larger than the input text. A row over this limit gets its own slice.
SLICE_BYTES = 2**20

SliceFunction = Callable[[pa.RecordBatch], dict | pa.RecordBatch]
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to Python workers so they can import it even if it is not installed."""
    app_id = spark.sparkContext.applicationId
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    # If the package is not a directory, it was imported from an archive, which is how Spark distributes it.
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    with zipfile.ZipFile(archive, "w") as zip_file:
        for path in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(path.relative_to(package_dir.parent)), path.read_bytes()
            )
    folder = Folder(spark, create_temp_folder(spark, "library"))
    zip_name = f"{package_dir.name}-{uuid4().hex}.zip"
    folder.create(zip_name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")
    _shipped_app_ids.add(app_id)


def iter_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``slice_bytes`` each, given a column of strings or their sizes."""
    sizes = column if pa.types.is_integer(column.type) else pc.binary_length(column)
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        limit = (end_offsets[start - 1] if start else 0) + slice_bytes
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield slice(start, stop)
        start = stop


def map_slices(
    df: DataFrame,
    slice_col: str,
    function: SliceFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``function`` over Arrow slices of ``df``, using ``slice_col`` to determine each row's size."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[slice_col], slice_bytes):
                yield pa.record_batch(function(batch[row_slice]))

    ship_library(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_texts(df: DataFrame, function: SliceFunction, schema: str) -> DataFrame:
    """Call ``map_slices`` with slices sized by the ``text`` column."""
    return map_slices(df, "text", function, schema)


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over a single text column. All other columns stay in the JVM."""

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    ship_library(spark)
    # Mark as nondeterministic so a filter on the result is not pushed down, which would evaluate the UDF twice.
    return arrow_udf(process_texts, return_type).asNondeterministic()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its run, given the run lengths."""
    return np.arange(sizes.sum()) - np.repeat(sizes_to_offsets(sizes)[:-1], sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.record_batch(fields).to_struct_array()


def to_blobs(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack each run into a binary value to avoid Spark's per-element conversion of lists."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(blobs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack binary values produced by ``to_blobs`` into a single flat array."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)
