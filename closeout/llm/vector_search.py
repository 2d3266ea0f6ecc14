"""Exact top-k inner product search using tiled matrix multiplication followed by a tree merge."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from closeout.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    ship_library,
    to_struct_array,
)
from closeout.llm.vectors import (
    is_finite_vector,
    iter_inner_products,
    score_type,
    to_matrix,
)
from closeout.sources.scratch import materialize

# Number of scores a task holds in memory at once, and number of partial top-k lists per query in one merge.
SCORES_AT_ONCE = 2**22
MERGE_FAN_IN = 64


def exact_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    block_rows: int = 2**14,
    shard_rows: int = 2**15,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` corpus rows by inner product.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each task multiplies one block of about
    ``block_rows`` queries by one shard of about ``shard_rows`` vectors and keeps ``k`` rows per query.
    Neither side is broadcast or collected. ``rank`` is 1-based, with ties broken by ascending ID.
    ``skip_own_id`` excludes corpus rows with the same ID as the query.

    If both sides hold integers, scores are exact longs that saturate on overflow; otherwise they are
    doubles. Shorter vectors are zero-padded. Rows with a null ID, a null vector, or a null or non-finite
    component are dropped. Queries are deduplicated, while duplicate corpus rows are ranked separately.
    A query returns fewer than ``k`` rows if the corpus is too small. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    score_dtype = score_type(queries, corpus)
    queries, query_metrics = materialize(
        _with_row_id(_prepare_vectors(queries, score_dtype).distinct()),
        count="count(*)",
    )
    corpus, corpus_metrics = materialize(
        _with_row_id(_prepare_vectors(corpus, score_dtype)), count="count(*)"
    )
    num_blocks = max(ceil(query_metrics["count"] / block_rows), 1)
    num_shards = max(
        ceil(corpus_metrics["count"] / shard_rows),
        ceil(corpus.sparkSession.sparkContext.defaultParallelism / num_blocks),
    )

    def group_by_tile(
        rows: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        tile_exprs = (
            f"pmod(hash(row_id), {num_partitions}) AS {partition_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )
        return rows.selectExpr("*", *tile_exprs).groupBy("block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard.sort_by("vec_id"), k, skip_own_id)

    ship_library(corpus.sparkSession)
    top_k_df = (
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(corpus, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            search,
            f"row_id long, query_id long, shard int, best array<struct<vec_id long, score {score_dtype}>>",
        )
    )
    comparator = "(a, b) -> CASE WHEN a = b THEN 0 WHEN (b.score, a.vec_id) < (a.score, b.vec_id) THEN -1 ELSE 1 END"
    merge_expr = expr(
        f"slice(array_sort(flatten(collect_list(best)), {comparator}), 1, {k}) AS best"
    )
    while True:
        top_k_df = top_k_df.groupBy(
            "row_id", "query_id", expr(f"shard DIV {MERGE_FAN_IN} AS shard")
        ).agg(merge_expr)
        num_shards = ceil(num_shards / MERGE_FAN_IN)
        if num_shards == 1:
            hits_df = top_k_df.selectExpr(
                "query_id", "posexplode(best) AS (place, hit)"
            )
            return hits_df.selectExpr(
                "query_id", "place + 1 AS rank", "hit.vec_id", "hit.score"
            )


def _prepare_vectors(rows: DataFrame, kind: str) -> DataFrame:
    valid_df = rows.filter(
        col("vec_id").isNotNull() & is_finite_vector(col("embedding"))
    )
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(embedding AS array<{kind}>) AS embedding"
    )


def _with_row_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("row_id", monotonically_increasing_id())


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return the top ``k`` rows of ``shard`` for each query in ``block``. The shard must be sorted by ID."""
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries = to_matrix(block["embedding"])
    vectors = to_matrix(shard["embedding"])
    hit_counts = np.zeros(len(block), np.int64)
    hit_indices = [np.empty(0, np.int64)]
    hit_scores = [np.empty(0, queries.dtype)]
    batch_size = SCORES_AT_ONCE // max(len(vec_ids), 1) + 1
    for start, scores in (
        iter_inner_products(queries, vectors, batch_size) if len(vec_ids) else ()
    ):
        batch = slice(start, start + batch_size)
        is_eligible = (query_ids[batch, None] != vec_ids) | (not skip_own_id)
        scores[~is_eligible] = scores.min()
        kth_score = np.partition(scores, -min(k, len(vec_ids)), axis=1)[
            :, -min(k, len(vec_ids)), None
        ]
        is_above = scores > kth_score
        is_tied = (scores == kth_score) & is_eligible
        in_top_k = is_above | is_tied & (
            is_tied.cumsum(axis=1, dtype=np.int32)
            <= k - is_above.sum(axis=1, keepdims=True)
        )
        hit_counts[batch] = in_top_k.sum(axis=1)
        hit_indices.append(np.nonzero(in_top_k)[1])
        hit_scores.append(scores[in_top_k])
    hits = to_list_array(
        sizes_to_offsets(hit_counts),
        to_struct_array(
            vec_id=vec_ids[np.concatenate(hit_indices)],
            score=np.concatenate(hit_scores),
        ),
    )
    return pa.table(
        {
            "row_id": block["row_id"],
            "query_id": query_ids,
            "shard": block["shard"],
            "best": hits,
        }
    )
