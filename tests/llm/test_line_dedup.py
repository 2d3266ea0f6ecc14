"""Compare the edit-distance join with brute-force Levenshtein distance over all pairs of lines."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from closeout.llm import edit_join
from closeout.llm.line_dedup import dedup_lines
from closeout.llm.sql_strings import within_edit_distance
from tests.llm.corpora import make_corpus_df, sort_rows, collect_sorted, table

COLUMNS = "doc_id", "text", "n_lines", "n_removed"
LETTERS = "ab é𠀀\ufeff"


def within(a, b, edits):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    steps = (a[1:], b[1:]), (a[1:], b), (a, b[1:])
    return a == b or edits > 0 and any(within(*step, edits - 1) for step in steps)


def apply_random_edits(random, line, edits):
    for _ in range(edits):
        position = random.choice(
            (0, len(line), random.randint(0, len(line)), random.randint(0, len(line)))
        )
        line = (
            line[:position]
            + random.choice(["", *LETTERS])
            + line[position + random.randint(0, 1) :]
        )
    return line


def brute_force(rows, max_edits, edit_share):
    seen = []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            edit_limits = (
                min(max_edits, int(edit_share * max(len(line), len(other))))
                for other in seen
            )
            if not line.strip(" ") or not any(
                map(within, [line] * len(seen), seen, edit_limits)
            ):
                retained_lines.append(line)
            seen += [line] if line.strip(" ") else []
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("limit", [1, 3, 15])
def test_bit_parallel_distance_matches_builtin_levenshtein(spark, limit):
    random = Random(limit)
    lines = [
        "".join(random.choices(LETTERS, k=random.choice((0, 1, 2, 5, 30, 150))))
        for _ in range(1_500)
    ]
    edited_lines = (
        apply_random_edits(random, line, random.randrange(3 * limit + 2))
        for line in lines
    )
    pairs = table(spark, "a string, b string", list(zip(lines, edited_lines)))
    result = pairs.selectExpr(
        f"{within_edit_distance('a', 'b', limit)} AS ours",
        f"levenshtein(a, b) <= {limit} AS theirs",
    )
    assert collect_sorted(result.distinct(), "ours", "theirs") == [
        (False, False),
        (True, True),
    ]


@pytest.fixture
def gridded(monkeypatch):
    """Record, per pass, how many lines probe an entire hot bucket and the maximum tiles on a grid's shorter side."""
    original_grid, grid_stats = edit_join._grid, []

    def spy_grid(probes, index):
        grid_stats.append(
            tuple(
                probes.selectExpr(
                    "count(DISTINCT place)", "max(least(down, across))"
                ).first()
            )
        )
        return original_grid(probes, index)

    monkeypatch.setattr(edit_join, "_grid", spy_grid)
    return grid_stats


@pytest.mark.parametrize(
    "max_edits, edit_share, tile_lines", [(2, 1, 1_024), (3, 0.125, 8)]
)
def test_dedup_lines_matches_brute_force(
    spark, no_broadcasts, max_edits, edit_share, tile_lines
):
    random = Random(max_edits)
    # These lengths straddle the boundaries where the edit limit or the segment width changes.
    sizes = 0, 1, 3, 7, 8, 16, 23, 47, 48, 54, 63, 64, 96, 128
    base_lines = ["".join(random.choices(LETTERS, k=size)) for size in sizes * 5]
    lines = [
        apply_random_edits(
            random, random.choice(base_lines), random.randrange(max_edits + 2)
        )
        for _ in range(400)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::80])) for doc_id in range(80)]
    deduplicated = dedup_lines(
        make_corpus_df(spark, rows),
        max_edits=max_edits,
        edit_share=edit_share,
        tile_lines=tile_lines,
    )
    assert collect_sorted(deduplicated, *COLUMNS) == sort_rows(
        brute_force(rows, max_edits, edit_share)
    )


def test_few_near_duplicates_in_hot_bucket_probe_multiple_tiles(spark, gridded):
    # Synthetic footers that differ from each other in at most two characters.
    rows = [
        (
            n,
            f"all rights reserved, see page {chr(0x400 + n % 50)}{chr(0x400 + n // 50)}",
        )
        for n in range(2_500)
    ]
    deduplicated = dedup_lines(make_corpus_df(spark, rows), tile_lines=100)
    assert (
        collect_sorted(deduplicated.filter("n_removed = 0"), "doc_id", "text")
        == rows[:1]
    )
    assert gridded == [(25, 1)]


def test_splits_hot_buckets_of_templated_lines_without_losing_matches(spark, gridded):
    random = Random(6)
    # Synthetic lines that share either a prefix or a middle section.
    templates = "posted in the weekly newsletter: {}{}", "{} was sent on to {}"
    fields = (
        ["".join(random.choices("abcdefghé𠀀", k=random.randint(6, 7))) for _ in "ab"]
        for _ in range(400)
    )
    lines = [random.choice(templates).format(*pair) for pair in fields]
    lines += [
        apply_random_edits(random, line, random.randrange(1, 4)) for line in lines[:150]
    ]
    rows = list(enumerate(random.sample(lines, len(lines))))
    assert collect_sorted(
        dedup_lines(make_corpus_df(spark, rows), tile_lines=24), *COLUMNS
    ) == sort_rows(brute_force(rows, 2, 0.1))
    assert len(gridded) > 1 and all(
        not n_lines or n_tiles <= edit_join.FEW_TILES for n_lines, n_tiles in gridded
    )


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = "".join(Random(1).choices("abcdef ", k=200_000))
    first_text = f"{long_line}\n\nshort"
    rows = [(1, first_text), (1, first_text), (2, f"x{long_line[:-1]}\n\nshort\nshorn")]
    rows += [(None, "short"), (3, None), (4, ""), (5, "y\n" * 20_000)]
    documents = make_corpus_df(spark, rows).withColumn("n_lines", lit("replaced"))
    deduplicated = dedup_lines(documents)
    expected = [(1, first_text, 3, 0)] * 2 + [
        (2, "\nshorn", 4, 2),
        (3, None, 0, 0),
        (4, "", 1, 0),
    ]
    assert collect_sorted(deduplicated, *COLUMNS) == [
        *expected,
        (5, "y\n", 20_001, 19_999),
        (None, "", 1, 1),
    ]
    assert deduplicated.columns == [*documents.columns, "n_removed"]


def test_empty_table_returns_no_rows(spark):
    assert dedup_lines(make_corpus_df(spark, [])).collect() == []
