"""An inverted multi-index (Babenko and Lempitsky, 2012) with score bounds for exact search.

Each vector is split into two subvectors with separate codebooks, and a pair of codewords defines a cell. A codeword's
radius is the distance to its farthest assigned subvector. The score of a query subvector ``q`` is therefore within
``|q| * radius`` of its dot product with the codeword, and a cell's bounds are the sum of the two subvector bounds.

Cells are laid out contiguously and split into equal-sized shards. A large cell spans multiple shards.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, monotonically_increasing_id

from closeout.llm.batches import sizes_to_offsets, ship_library
from closeout.llm.vectors import to_matrix
from closeout.sources.scratch import materialize

# The directory has at most MAX_CODEWORDS**2 cells, which limits the data collected and broadcast.
MAX_CODEWORDS = 512
LLOYD_STEPS = 10
# Relative tolerance used to widen the bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class IndexSizes:
    """Target cell and shard sizes, and the maximum codebook training sample size. These do not affect results."""

    cell_rows: int = 256
    shard_rows: int = 2**15
    training_rows: int = 8192


@dataclass(frozen=True)
class CellDirectory:
    """Index metadata for selecting cells to probe. Cell ``c`` spans rows ``offsets[c]`` to ``offsets[c + 1]``."""

    codebooks: np.ndarray
    radii: np.ndarray
    offsets: list[int]
    shard_rows: int

    @property
    def width(self) -> int:
        """The dimension to which vectors are padded or truncated."""
        return 2 * self.codebooks.shape[2]

    def cells_by_bound(self, query: np.ndarray) -> Iterator[tuple[float, float, int]]:
        """Yield each cell's upper score bound, lower score bound and id, in descending order of upper bound.

        Uses the multi-sequence algorithm: the codewords of each subspace are sorted, and a heap tracks the
        frontier of the grid of their pairwise sums.
        """
        bounds = self._half_bounds(query)
        sort_indices = np.argsort(-bounds[0], axis=1, kind="stable")
        upper, lower = (
            np.take_along_axis(bound, sort_indices, 1).tolist() for bound in bounds
        )
        (codes_0, codes_1), n_codewords = sort_indices.tolist(), sort_indices.shape[1]
        frontier = [(-upper[0][0] - upper[1][0], 0, 0)]
        while frontier:
            neg_upper, row, column = heappop(frontier)
            yield -neg_upper, lower[0][row] + lower[1][column], codes_0[
                row
            ] * n_codewords + codes_1[column]
            if column + 1 < n_codewords:
                heappush(
                    frontier, (-upper[0][row] - upper[1][column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < n_codewords:
                heappush(frontier, (-upper[0][row + 1] - upper[1][0], row + 1, 0))

    def listed_by_bound(
        self, query: np.ndarray, cells: list[int]
    ) -> list[tuple[float, float, int]]:
        """Return the ``cells_by_bound`` entries for the given cells without traversing the others."""
        codes_0, codes_1 = np.divmod(cells, self.radii.shape[1])
        upper, lower = (
            (bound[0, codes_0] + bound[1, codes_1]).tolist()
            for bound in self._half_bounds(query)
        )
        return sorted(zip(upper, lower, cells), reverse=True)

    def visit(
        self,
        query: np.ndarray,
        min_score: float,
        max_score: float,
        scan_range: range,
        candidate_cells: list[int] | None = None,
    ) -> tuple[dict[int, list[int]], bool]:
        """Return the cells that may match the score range, grouped by shard, and whether all later cells are ruled out.

        Cells are scanned in bound order and selected only if the row count of the preceding cells is in ``scan_range``.
        Pass ``candidate_cells`` to restrict the scan to the cells known to contain the target rows.
        """
        cells_by_shard = defaultdict(list)
        rows_scanned = 0
        for upper, lower, cell in (
            self.listed_by_bound(query, candidate_cells)
            if candidate_cells
            else self.cells_by_bound(query)
        ):
            if upper < min_score or rows_scanned == self.offsets[-1]:
                break
            if rows_scanned >= scan_range.stop:
                return cells_by_shard, False
            start = self.offsets[cell]
            stop = self.offsets[cell + 1]
            if rows_scanned >= scan_range.start and start < stop and lower <= max_score:
                for shard in range(
                    start // self.shard_rows, (stop - 1) // self.shard_rows + 1
                ):
                    cells_by_shard[shard].append(cell)
            rows_scanned += stop - start
        return cells_by_shard, True

    def _half_bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return upper and lower score bounds for the assigned subvectors, indexed by subspace and codeword."""
        subvectors = query.reshape(2, -1).astype(float)
        codeword_scores = np.einsum("hkd,hd->hk", self.codebooks, subvectors)
        margins = np.linalg.norm(subvectors, axis=1, keepdims=True) * self.radii
        return codeword_scores + margins, codeword_scores - margins


def build_index(df: DataFrame, sizes: IndexSizes) -> tuple[CellDirectory, DataFrame]:
    """Return the cell directory and ``df`` with ``cell`` and ``shard`` added. Each row needs a valid ``embedding``."""
    spark = df.sparkSession
    n_rows, max_dim = df.selectExpr(
        "greatest(count(*), 1)", "greatest(max(size(embedding)), 1)"
    ).first()
    width = max_dim + max_dim % 2
    n_codewords = min(ceil(sqrt(n_rows / sizes.cell_rows)), MAX_CODEWORDS)
    sample = (
        df.select("embedding")
        .sample(min(sizes.training_rows / n_rows, 1.0), seed=0)
        .limit(sizes.training_rows)
    )
    codebooks = np.stack(
        [
            _fit_codebook(subvectors, n_codewords)
            for subvectors in _split_subvectors(sample.toArrow()["embedding"], width)
        ]
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (codes_0, distances_0), (codes_1, distances_1) = map(
                _find_nearest_codewords,
                _split_subvectors(batch["embedding"], width),
                codebooks,
            )
            new_columns = {
                "cell": codes_0 * n_codewords + codes_1,
                "distance_0": distances_0,
                "distance_1": distances_1,
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | new_columns
            )

    ship_library(spark)
    assigned = df.mapInArrow(
        assign_cells,
        f"{df.schema.toDDL()}, cell long, distance_0 double, distance_1 double",
    )
    assigned = materialize(
        assigned.withColumn("row_id", monotonically_increasing_id())
    ).rows
    cell_stats = (
        assigned.groupBy("cell")
        .agg(count("*"), F.max("distance_0"), F.max("distance_1"))
        .toArrow()
    )
    cells, counts, *distances = (column.to_numpy() for column in cell_stats.columns)

    radii = np.zeros((2, n_codewords))
    cell_sizes = np.zeros(n_codewords**2, np.int64)
    for subspace, codes in enumerate(np.divmod(cells, n_codewords)):
        np.maximum.at(radii[subspace], codes, distances[subspace])
    radii += _TOLERANCE * (radii + np.linalg.norm(codebooks, axis=2))
    cell_sizes[cells] = counts
    offsets = sizes_to_offsets(cell_sizes)
    shard_rows = min(
        sizes.shard_rows, ceil(n_rows / spark.sparkContext.defaultParallelism)
    )

    layout = spark.createDataFrame(
        pa.table({"cell": cells, "start": offsets[cells], "size": counts})
    )
    shard = expr(f"(start + pmod(xxhash64(row_id), size)) DIV {shard_rows} AS shard")
    sharded = assigned.join(broadcast(layout), "cell").select(
        *df.columns, "cell", shard
    )
    return CellDirectory(codebooks, radii, offsets.tolist(), shard_rows), sharded


def _split_subvectors(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    return np.hsplit(to_matrix(vectors, width).astype(float), 2)


def _fit_codebook(points: np.ndarray, n_codewords: int) -> np.ndarray:
    """Fit a codebook with Lloyd's k-means, initialized from randomly sampled points."""
    if not len(points):
        return np.zeros((n_codewords, points.shape[1]))
    codebook = np.random.default_rng(0).choice(
        points, n_codewords, replace=len(points) < n_codewords
    )
    for _ in range(LLOYD_STEPS):
        membership = (
            _find_nearest_codewords(points, codebook)[0]
            == np.arange(n_codewords)[:, None]
        )
        non_empty = membership.any(axis=1)
        codebook[non_empty] = (
            membership[non_empty]
            @ points
            / membership[non_empty].sum(axis=1, keepdims=True)
        )
    return codebook


def _find_nearest_codewords(
    points: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest codeword and the distance to it."""
    codes = np.argmin((codebook**2).sum(axis=1) - 2 * points @ codebook.T, axis=1)
    return codes, np.linalg.norm(points - codebook[codes], axis=1)
