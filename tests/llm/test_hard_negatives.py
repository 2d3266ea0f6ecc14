"""Compare the multi-index search with brute-force scoring and check its early-termination bounds."""

from fractions import Fraction
from random import Random

import numpy as np
import pytest

from closeout.llm import window_search
from closeout.llm.hard_negatives import mine_hard_negatives
from closeout.llm.multi_index import IndexSizes, build_index
from tests.llm.corpora import sort_rows, collect_sorted, table

COLUMNS = (
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
)


def make_vectors_df(spark, rows, element_type="long"):
    return table(
        spark, f"vec_id long, label long, embedding array<{element_type}>", rows
    )


def generate_clustered_vectors(count, seed):
    random = Random(seed)
    centres = [[random.randint(-60, 60) for _ in range(7)] for _ in range(12)]
    return [
        (
            n,
            random.randrange(3),
            [x + random.randint(-4, 4) for x in random.choice(centres)],
        )
        for n in range(count)
    ]


def brute_force(
    anchors, rows, max_positives=5, max_negatives=10, ratios=("0.3", "0.9")
):
    def is_valid_row(row):
        return None not in row and None not in row[2] and np.isfinite(row[2]).all()

    min_ratio, max_ratio = map(Fraction, ratios)
    for anchor_id, label, vector in {
        (*row[:2], tuple(row[2])) for row in filter(is_valid_row, anchors)
    }:
        candidates = (row for row in filter(is_valid_row, rows) if row[0] != anchor_id)
        scored = sorted(
            (-sum(x * y for x, y in zip(vector, row[2])), row[0], row[1] == label)
            for row in candidates
        )
        for positive_key, positive_id, _ in [row for row in scored if row[2]][
            :max_positives
        ]:
            in_window = [
                row
                for row in scored
                if not row[2]
                and min_ratio * -positive_key <= -row[0] <= max_ratio * -positive_key
            ]
            for rank, (negative_key, negative_id, _) in enumerate(
                in_window[:max_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, -positive_key, -negative_key


def test_triplets_match_brute_force_across_shards_and_passes(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(window_search, "BLOCK_SEARCHES", 40)
    rows = generate_clustered_vectors(600, seed=1)
    # A third of the rows share the same vector, so their scores tie and their cell exceeds its target size.
    rows += [(n, n % 3, rows[0][2]) for n in range(600, 900)]
    edge_cases = [None, [1, None], [], [0] * 7, [5, 5], [9] * 12, [2**28] * 7]
    rows += [(1_000 + 20 * n, 0, vector) for n, vector in enumerate(edge_cases)]
    rows += [
        (None, 0, [9] * 7),
        (2_000, None, [9] * 7),
        (2_020, 77, [9] * 7),
        rows[20],
        rows[21],
    ]
    anchors = [row for row in rows if row[0] is None or row[0] % 20 == 0] + [
        (-20, 1, [3] * 20)
    ]
    sizes = IndexSizes(cell_rows=8, shard_rows=150, training_rows=200)
    triplets = mine_hard_negatives(
        make_vectors_df(spark, anchors), make_vectors_df(spark, rows), sizes=sizes
    )
    expected = sort_rows(brute_force(anchors, rows))
    assert collect_sorted(triplets, *COLUMNS) == expected and len(expected) > 1_500


def test_finds_rare_label_positives_without_full_scan(spark, monkeypatch):
    scanned_cell_counts = []
    original_scan = window_search.WindowSearch._scan

    def spy_scan(index, planned, k, same_label):
        if same_label:
            scanned_cell_counts.append(
                planned.selectExpr(
                    "explode(array_distinct(flatten(visits.cells)))"
                ).count()
            )
        return original_scan(index, planned, k, same_label)

    monkeypatch.setattr(window_search.WindowSearch, "_scan", spy_scan)
    # Each label has only three rows, fewer than the five positives requested.
    rows = [
        (n, n // 3, vector)
        for n, _, vector in generate_clustered_vectors(1_500, seed=4)
    ]
    anchors = [*rows[::50], (-1, -1, [5] * 7)]
    triplets = mine_hard_negatives(
        make_vectors_df(spark, anchors),
        make_vectors_df(spark, rows),
        sizes=IndexSizes(cell_rows=8),
    )
    expected = sort_rows(brute_force(anchors, rows))
    assert collect_sorted(triplets, *COLUMNS) == expected and len(expected) > 100
    assert sum(scanned_cell_counts) <= 3 * len(anchors)


def test_score_window_is_inclusive_with_float_vectors(spark):
    scores = {
        1: 8.0,
        2: -1.0,
        3: 6.0,
        4: 6.25,
        5: 2.0,
        6: 1.75,
        7: 6.0,
        8: float("nan"),
        9: float("inf"),
        10: -0.5,
    }
    rows = [
        (0, 0, [1.0, 0.0]),
        *((n, int(n > 2), [score, 3.0]) for n, score in scores.items()),
    ]
    anchors = make_vectors_df(spark, rows[:1], "double")
    corpus = make_vectors_df(spark, rows, "double")
    triplets = collect_sorted(
        mine_hard_negatives(anchors, corpus, min_ratio=0.25, max_ratio=0.75), *COLUMNS
    )
    assert triplets == list(brute_force(rows[:1], rows, ratios=("0.25", "0.75")))
    assert [negative_id for _, _, _, negative_id, _, _ in triplets] == [3, 7, 5]


def test_cells_are_sorted_by_valid_bounds_and_search_prunes_most_rows(spark):
    rows = generate_clustered_vectors(2_000, seed=2)
    sizes = IndexSizes(cell_rows=8, shard_rows=100, training_rows=300)
    directory, indexed = build_index(
        make_vectors_df(spark, rows).select("vec_id", "embedding"), sizes
    )
    indexed = indexed.toArrow()
    cells = indexed["cell"].to_numpy()
    points = np.array(indexed["embedding"].to_pylist())
    assert (
        len(cells) == len(rows) and np.bincount(indexed["shard"].to_numpy()).max() < 150
    )

    for query in points[::400]:
        scores = points @ query
        padded = np.append(query, 0)
        upper, lower, order = map(np.array, zip(*directory.cells_by_bound(padded)))
        assert (
            sorted(order) == list(range(len(directory.offsets) - 1))
            and (np.diff(upper) <= 0).all()
        )
        assert set(directory.listed_by_bound(padded, order[::7].tolist())) == set(
            list(zip(upper, lower, order))[::7]
        )
        cell_ranks = np.argsort(order)[cells]
        assert (lower[cell_ranks] <= scores).all() and (
            scores <= upper[cell_ranks]
        ).all()

        min_score = np.sort(scores)[-10]
        visits, is_complete = directory.visit(
            padded, min_score, scores.max(), range(len(rows))
        )
        visited = np.isin(cells, np.concatenate(list(visits.values())))
        assert (
            is_complete and visited[scores >= min_score].all() and visited.mean() < 0.4
        )


def test_empty_tables_return_no_triplets_and_invalid_window_raises(spark):
    vectors_df = make_vectors_df(spark, generate_clustered_vectors(5, seed=3))
    empty_df = make_vectors_df(spark, [])
    assert (
        mine_hard_negatives(vectors_df, empty_df).count()
        == mine_hard_negatives(empty_df, vectors_df).count()
        == 0
    )
    with pytest.raises(ValueError):
        mine_hard_negatives(vectors_df, vectors_df, min_ratio=0.9, max_ratio=0.3)
