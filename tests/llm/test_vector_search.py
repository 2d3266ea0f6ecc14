"""Test tiled top-k search against a brute-force Python implementation."""

from random import Random

from pyspark.sql.functions import col

from closeout.llm import vector_search
from closeout.llm.vector_search import exact_top_k
from closeout.llm.vectors import quantize
from tests.llm.corpora import sort_rows, collect_sorted, table

COLUMNS = "query_id", "rank", "vec_id", "score"


def make_vectors_df(spark, rows, element_type="long"):
    return table(spark, f"vec_id long, embedding array<{element_type}>", rows)


def brute_force(queries, rows, k):
    for query_id, query in queries:
        candidates = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        )


def test_tiled_multilevel_merge_matches_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "MERGE_FAN_IN", 4)
    rng = Random(6)
    rows = [
        (n, [rng.randint(-2, 2) for _ in range(rng.choice((0, 3, 4, 4)))])
        for n in range(-20, 200)
    ]
    rows += rows[18:22]
    corpus_df = make_vectors_df(
        spark, [*rows, (None, [9, 9]), (300, None), (310, [9, None])]
    )
    top_k_df = exact_top_k(
        corpus_df.filter("vec_id % 10 = 0"),
        corpus_df,
        5,
        skip_own_id=True,
        block_rows=8,
        shard_rows=5,
    )
    queries = {vec_id: vector for vec_id, vector in rows if vec_id % 10 == 0}
    assert collect_sorted(top_k_df, *COLUMNS) == sort_rows(
        brute_force(queries.items(), rows, 5)
    )


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(
    spark,
):
    corpus_df = make_vectors_df(
        spark, [(1, [2**30 + 1]), (2, [2**62]), (3, [-(2**62)])]
    )
    top_k_df = exact_top_k(make_vectors_df(spark, [(1, [2**30 + 1])]), corpus_df, 5)
    assert collect_sorted(top_k_df, *COLUMNS) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 1, (2**30 + 1) ** 2),
        (1, 3, 3, -(2**63)),
    ]


def test_floats_are_scored_as_doubles_and_quantization_rounds_down(spark):
    corpus_df = make_vectors_df(
        spark,
        [
            (1, [0.5, -0.25]),
            (2, [float("nan")]),
            (3, [float("-inf")]),
            (4, [0.125, 0.0]),
        ],
        "float",
    )
    assert collect_sorted(
        exact_top_k(corpus_df, corpus_df, 1, skip_own_id=True), *COLUMNS
    ) == [(1, 1, 4, 0.0625), (4, 1, 1, 0.0625)]
    quantized_df = corpus_df.select("vec_id", quantize(col("embedding"), 2))
    assert dict(quantized_df.collect()) == {1: [1, -1], 2: None, 3: None, 4: [0, 0]}


def test_returns_no_rows_for_empty_input_or_self_match_only(spark):
    single_row_df = make_vectors_df(spark, [(0, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, corpus_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert exact_top_k(queries_df, corpus_df, 3, skip_own_id=True).count() == 0
