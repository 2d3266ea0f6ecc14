"""Check source mixing against hand-computed targets and the guarantees of systematic sampling."""

from collections import Counter
from math import ceil, floor
from random import Random

import pytest

from closeout.llm import mixing
from closeout.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import collect_sorted, table
from tests.support import get_physical_plan

SCHEMA = "doc_id long, text string, source string"


def make_weights_df(spark, rows):
    return table(spark, "source string, weight double", rows)


def test_assigns_weights_round_robin_in_code_point_order(spark):
    documents = table(
        spark, SCHEMA, [(1, "", source) for source in ("b", None, "B", "", "é", "b")]
    )
    assert dict(cyclic_weights(documents, (5, 2, 1)).collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 400, None: 480, "unweighted": 10, "wordless": 0}
    documents = table(
        spark,
        SCHEMA,
        [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())],
    )
    weights = make_weights_df(
        spark,
        [
            ("a", 5.0),
            ("b", 2.0),
            ("c", 1.0),
            (None, 1.0),
            ("wordless", 1.0),
            ("absent", 9.0),
        ],
    )
    # Source b starts with 200 of the 1,000 words. The excess from a would raise that to 485, so b is capped too.
    expected = {"a": 30, "b": 300, "c": 335, None: 335, "unweighted": 0, "wordless": 0}
    assert dict(
        plan_mix(documents, weights).select("source", "target").collect()
    ) == pytest.approx(expected)


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark, no_broadcasts
):
    random = Random(4)
    rows = [
        (n, "w\t" * random.randrange(60), random.choice(["hot"] * 5 + ["a", "b", None]))
        for n in range(900)
    ]
    rows += [
        (None, "no id", "a"),
        (1_000, None, "a"),
        (1_001, "w " * 3_000, "hot"),
        rows[0],
        rows[0],
    ]
    documents = table(spark, SCHEMA, rows)
    weights = make_weights_df(
        spark, [("a", 5.0), ("b", 2.0), ("hot", 1.0), (None, 2.0)]
    )
    plan = plan_mix(documents, weights).collect()
    assert len(plan) == len(rows)
    for source in ("a", "b", "hot", None):
        source_rows = [row for row in plan if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) < max(
            row.size for row in source_rows
        )
        assert (
            {row.copies for row in source_rows if row.size}
            <= {floor(rate), ceil(rate)}
            <= {0, 1, 2, 3}
        )

    mixed = mix_sources(documents.repartition(7), weights)
    assert mixed.columns == documents.columns
    assert get_physical_plan(mixed).count("Exchange hashpartitioning") == 2
    assert Counter(collect_sorted(mixed, "doc_id")) == Counter(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )


def test_copy_counts_match_cumulative_sum_reference(spark):
    documents = table(
        spark, SCHEMA, [(n, "w " * (1 + n % 17), "aab"[n % 3]) for n in range(200)]
    )
    draw_exprs = (
        "xxhash64(0, content) AS draw",
        "pmod(xxhash64(0, '=' || source), 1000000000) / 1E9 AS offset",
    )
    running_totals = {}
    plan = (
        plan_mix(documents, make_weights_df(spark, [("a", 1.0), ("b", 3.0)]))
        .selectExpr("*", *draw_exprs)
        .collect()
    )
    for row in sorted(plan, key=lambda row: (row.size, row.draw)):
        previous_total = running_totals.get(row.source, row.offset)
        running_totals[row.source] = previous_total + row.target / row.source_size
        assert row.copies == floor(running_totals[row.source]) - floor(previous_total)


def test_heavily_duplicated_row_is_replicated_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_COPIES_IN_PLACE", 10)
    documents = table(spark, SCHEMA, [(1, "same", "a")] * 40)
    assert (
        mix_sources(documents, make_weights_df(spark, [("a", 1.0)]), budget=2.5).count()
        == 100
    )


def test_empty_table_returns_empty_mix(spark):
    documents = table(spark, SCHEMA, [])
    assert mix_sources(documents, cyclic_weights(documents, (5, 2, 1))).count() == 0
