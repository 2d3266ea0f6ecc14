"""Exact top-k search over a multi-index, restricted to given score windows.

Each search probes cells in its own order, covering a larger range on every pass, and is routed only to the
shards that hold those cells. Once a window has k hits, its lower bound rises to the k-th best score.
A search is certified, and skips later passes, when no remaining cell can score within any of its windows.

A rare label may never fill a window, so a search for that label probes only the cells that contain it.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_set, desc, expr, lit, row_number

from closeout.llm.batches import positions_in_runs, run_offsets
from closeout.llm.multi_index import IndexSizes, build_index
from closeout.llm.vectors import iter_inner_products, score_type, to_matrix
from closeout.operators.joins import lookup_join, prefilter
from closeout.sources.scratch import materialize

# The first pass scans the row count of this many average cells. The limit grows GROWTH-fold on each later pass.
FIRST_CELLS = 16
GROWTH = 16
# Each task scans one shard for about BLOCK_SEARCHES searches and holds SCORES_AT_ONCE scores in memory at a time.
BLOCK_SEARCHES = 4096
SCORES_AT_ONCE = 2**20
# A label is rare if it appears in at most RARE_SHARE of the cells and in at most MAX_RARE_CELLS cells.
RARE_SHARE = 1 / 16
MAX_RARE_CELLS = 1024

_VISITS = pa.list_(pa.struct({"shard": pa.int64(), "cells": pa.list_(pa.int32())}))


class WindowSearch:
    """A search index over a corpus of ``(vec_id, label, embedding)`` rows. All three columns must be non-null."""

    def __init__(self, corpus: DataFrame, sizes: IndexSizes):
        directory, self._rows = build_index(corpus, sizes)
        self._directory = corpus.sparkSession.sparkContext.broadcast(directory)
        self._first_stretch = range(FIRST_CELLS * sizes.cell_rows)
        self._rare_cells = min(int(RARE_SHARE * len(directory.offsets)), MAX_RARE_CELLS)
        self._hits = (
            f"search_id long, window long, vec_id long, score {score_type(corpus)}"
        )

    def best(self, searches: DataFrame, k: int, *, same_label: bool) -> DataFrame:
        """Return the top ``k`` hits per window as ``(search_id, window, vec_id, score, rank)``.

        Each search has a unique ``search_id``, the corpus columns, and one or more score windows from
        ``lows[window]`` to ``highs[window]``, inclusive. It matches rows with its label if ``same_label`` is
        true and rows with any other label otherwise, always excluding its own id. Ties go to the lower id.
        """
        rank_window = Window.partitionBy("search_id", "window").orderBy(
            desc("score"), "vec_id"
        )
        scan_range = self._first_stretch
        top_hits = None
        no_cell_filter = lit(None).cast("array<int>")
        searches = (
            self._with_own_cells(searches)
            if same_label
            else searches.withColumn("among", no_cell_filter)
        )
        while True:
            planned, metrics = materialize(
                self._plan(searches, scan_range), uncertain="count_if(NOT certified)"
            )
            hits = self._scan(planned, k, same_label)
            hits = hits if top_hits is None else hits.unionByName(top_hits.drop("rank"))
            top_hits = materialize(
                hits.withColumn("rank", row_number().over(rank_window)).filter(
                    f"rank <= {k}"
                )
            ).rows
            if not metrics["uncertain"]:
                return top_hits
            kth_hits = top_hits.filter(f"rank = {k}").groupBy("search_id")
            thresholds = kth_hits.agg(
                expr(
                    "map_from_entries(collect_list(struct(int(window), score))) AS worst"
                )
            )
            new_lows = expr(
                "transform(lows, (low, window) -> coalesce(try_element_at(worst, window), low))"
            )
            pending = planned.filter("NOT certified").join(
                thresholds, "search_id", "left"
            )
            searches = pending.withColumn("lows", new_lows).select(searches.columns)
            scan_range = range(scan_range.stop, scan_range.stop * GROWTH)

    def _with_own_cells(self, searches: DataFrame) -> DataFrame:
        """Keep searches whose label is in the corpus and add ``among``: the label's cells if rare, otherwise null."""
        candidates = prefilter(
            self._rows.selectExpr("label", "int(cell) AS cell"), "label", searches
        )
        # Each collected set is bounded by the directory size, regardless of the label's row count.
        label_cells = candidates.groupBy("label").agg(
            collect_set("cell").alias("cells")
        )
        cell_filters = label_cells.selectExpr(
            "label", f"IF(size(cells) <= {self._rare_cells}, cells, NULL) AS among"
        )
        return lookup_join(
            searches, materialize(cell_filters).rows, "label", spread="search_id"
        )

    def _plan(self, searches: DataFrame, scan_range: range) -> DataFrame:
        """Add the cells each search probes in this pass (``visits``) and whether it is then ``certified``."""
        broadcast_directory = self._directory

        def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            directory = broadcast_directory.value
            step = SCORES_AT_ONCE // len(directory.offsets) + 1
            for chunk in (
                batch[start : start + step]
                for batch in batches
                for start in range(0, len(batch), step)
            ):
                queries = to_matrix(chunk["embedding"], directory.width)
                search_params = zip(
                    queries,
                    *(chunk[name].to_pylist() for name in ("lows", "highs", "among")),
                )
                plans = [
                    directory.visit(
                        query, min(lows), max(highs), scan_range, cell_filter
                    )
                    for query, lows, highs, cell_filter in search_params
                ]
                visits = pa.array(
                    [list(cells_by_shard.items()) for cells_by_shard, _ in plans],
                    _VISITS,
                )
                yield chunk.append_column("visits", visits).append_column(
                    "certified", [done for _, done in plans]
                )

        plan_ddl = (
            "visits array<struct<shard long, cells array<int>>>, certified boolean"
        )
        return searches.mapInArrow(
            plan_batches, f"{searches.schema.toDDL()}, {plan_ddl}"
        )

    def _scan(self, planned: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return each shard's top hits. Hot shards are replicated across tasks, and unprobed shards are skipped."""
        visits = planned.selectExpr("*", "inline(visits)").drop("visits", "among")
        block_counts = visits.groupBy("shard").agg(
            expr(f"ceil(count(*) / {BLOCK_SEARCHES}) AS blocks")
        )
        block_counts = materialize(block_counts).rows
        visits = lookup_join(visits, block_counts, "shard", spread="search_id")
        rows = lookup_join(self._rows, block_counts, "shard", spread="vec_id")
        salted_visits = visits.selectExpr(
            "*", "pmod(xxhash64(search_id), blocks) AS block"
        ).drop("blocks")
        replicated_rows = rows.selectExpr(
            "*", "explode(sequence(0L, blocks - 1)) AS block"
        ).drop("blocks")
        tiles = salted_visits.groupBy("shard", "block").cogroup(
            replicated_rows.groupBy("shard", "block")
        )
        return tiles.applyInArrow(
            lambda block, shard: _scan_tile(block, shard, k, same_label), self._hits
        )


class _TopKHits:
    """Tracks the top ``k`` hits per search and window. A full window's lower bound rises as better hits arrive."""

    def __init__(self, searches: pa.Table, k: int):
        self._k = k
        self._search_ids = searches["search_id"].to_numpy()
        self._lows = to_matrix(searches["lows"])
        self._highs = to_matrix(searches["highs"])
        self._windows = self._lows.shape[1]
        # Set low > high for padded windows so that they match nothing.
        self._lows[
            np.arange(self._windows)
            >= pc.list_value_length(searches["lows"]).to_numpy()[:, None]
        ] = 1
        self._last_ids = np.full(self._lows.shape, np.iinfo(np.int64).max)
        self._hits = [
            (
                np.empty(0, np.int64),
                np.empty(0, np.int64),
                np.empty(0, self._lows.dtype),
            )
        ]
        self._unsettled = 0

    def offer(
        self,
        search_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Buffer the entries of a search-by-row score matrix that pass ``mask`` and fall within a window."""
        for window in range(self._windows):
            low, high, last_id = (
                bounds[search_indices, window, None]
                for bounds in (self._lows, self._highs, self._last_ids)
            )
            in_window = (scores <= high) & (
                (scores > low) | (scores == low) & (ids <= last_id)
            )
            search, row = np.nonzero(mask & in_window)
            self._hits.append(
                (
                    search_indices[search] * self._windows + window,
                    ids[row],
                    scores[search, row],
                )
            )
            self._unsettled += len(row)
            if self._unsettled > self._k * self._lows.size:
                self._settle()

    def table(self) -> pa.Table:
        """Return the top ``k`` hits per window as an Arrow table."""
        slots, ids, scores = self._settle()
        search, window = np.divmod(slots, max(self._windows, 1))
        return pa.table(
            {
                "search_id": self._search_ids[search],
                "window": window,
                "vec_id": ids,
                "score": scores,
            }
        )

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slots, ids, scores = map(np.concatenate, zip(*self._hits))
        order = np.lexsort((~ids, scores, slots))[::-1]
        ranks = positions_in_runs(np.diff(run_offsets(slots[order])))
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._lows.flat[slots[kth]], self._last_ids.flat[slots[kth]] = (
            scores[kth],
            ids[kth],
        )
        self._hits, self._unsettled = [(slots[top_k], ids[top_k], scores[top_k])], 0
        return self._hits[0]


def _scan_tile(
    searches: pa.Table, rows: pa.Table, k: int, same_label: bool
) -> pa.Table:
    """Score each cell of a shard against the searches that probe it and return the top ``k`` hits per window."""
    rows = rows.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    query_ids = searches["vec_id"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    row_cells = rows["cell"].to_numpy()
    queries = to_matrix(searches["embedding"])
    vectors = to_matrix(rows["embedding"])
    all_labels = pa.concat_arrays(
        [table["label"].combine_chunks() for table in (searches, rows)]
    )
    query_labels, labels = np.split(
        all_labels.dictionary_encode().indices.to_numpy(), [len(searches)]
    )

    cells = pc.list_flatten(searches["cells"]).to_numpy()
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    search_indices = pc.list_parent_indices(
        searches["cells"].combine_chunks()
    ).to_numpy()[order]
    top_hits = _TopKHits(searches, k)
    for start, stop in pairwise(run_offsets(cells)):
        row_start, row_stop = np.searchsorted(
            row_cells, [cells[start], cells[start] + 1]
        )
        cell_searches = search_indices[start:stop]
        batch_size = SCORES_AT_ONCE // (stop - start) + 1
        for offset, scores in iter_inner_products(
            vectors[row_start:row_stop], queries[cell_searches], batch_size
        ):
            batch = slice(row_start + offset, row_start + offset + len(scores))
            mask = (
                (query_labels[cell_searches, None] == labels[batch]) == same_label
            ) & (query_ids[cell_searches, None] != ids[batch])
            top_hits.offer(cell_searches, ids[batch], scores.T, mask)
    return top_hits.table()
