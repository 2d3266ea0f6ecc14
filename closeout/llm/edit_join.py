"""Find lines within a small edit distance of an earlier line, using only built-in Spark functions.

This is a segment-partition edit join (Li, Deng, Wang and Feng, "Pass-Join", 2011). Each line is indexed by
``max_edits + 1`` segments, so at least one is unchanged in any match. A line probes the index with the
substrings that could be an unchanged segment of a line of similar length. Candidate pairs are verified by
banded bit-parallel edit distance, in a semi join that stops at a line's first match.

A first pass joins on hashes only, to find the few lines with any candidate. Only their text is shuffled.

A segment shared by many lines is a hot key, and ``crowds`` holds the groups of lines with such keys. Each
line is first compared with one tile of its group, which resolves almost all of a near-duplicate cluster in
linear time. If many lines remain, the segment and the group's common prefix and suffix are stripped. Lines
that match through that segment still match without it, so the join is repeated within the group on the
remaining text (``rest``). Only groups that this cannot reduce fall back to an all-pairs comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pmod

from closeout.llm.sql_strings import (
    common_prefix_length,
    utf32_slice,
    to_utf32,
    within_edit_distance,
)
from closeout.operators.joins import lookup_join, split_by_bloom_filter, sparse_join
from closeout.sources.scratch import MaterializedTable, materialize

# A hot-key group with at most this many tiles on either side is not worth splitting.
FEW_TILES = 2
# A split may grow the candidate pair count by this factor, since a long common middle takes several splits to remove.
MAX_GROWTH = 1.1

# Initial state: all lines share one key, and ``rest`` is the full line.
_WHOLE_LINE = ("line AS rest", "0L AS key", "true AS indexed", "true AS probing")


@dataclass(frozen=True)
class EditJoin:
    """Match lines whose edit distance is at most ``edit_share`` of the longer length, capped at ``max_edits``."""

    max_edits: int
    edit_share: Fraction
    tile_lines: int

    def near_repeats(self, lines: DataFrame) -> Iterator[DataFrame]:
        """Yield DataFrames with the first ``place`` of each ``line`` that matches an earlier line.

        The input must also have a ``line_hash`` column.
        """
        lines = self._suspects(lines).selectExpr("*", *_WHOLE_LINE)
        while True:
            tiled, totals = self._tiled(self._keys(lines))
            matched = self._matched(
                tiled.filter("probing"),
                tiled.filter("indexed AND (probing OR NOT crowded)"),
            )
            if not totals["crowds"]:
                yield matched
                return
            matched = materialize(matched.distinct()).rows
            yield matched

            crowds, totals = self._measured(
                tiled.filter("crowded").select(*lines.columns, "start", "width"),
                matched,
            )
            if totals["large"]:
                split_keys, totals = materialize(
                    self._worth_splitting(crowds.filter("large")), large="count(*)"
                )
            unsplit = (
                lookup_join(crowds, split_keys, "key", "left_anti", spread="line_hash")
                if totals["large"]
                else crowds
            )
            yield self._matched(
                *_grid(unsplit.filter("probing"), unsplit.filter("indexed"))
            )
            if not totals["large"]:
                return
            lines = lookup_join(
                crowds, split_keys, "key", "left_semi", spread="line_hash"
            ).select(lines.columns)

    def _budget(self, size: str) -> str:
        return f"least({self.max_edits}, ({size}) * {self.edit_share.numerator}L DIV {self.edit_share.denominator})"

    def _suspects(self, lines: DataFrame) -> DataFrame:
        """Return the distinct lines that may share a segment with another, with their first ``place`` and sketches."""
        sized = lines.selectExpr(
            "line_hash", "line", "place", "length(line) AS size", *_WHOLE_LINE
        )
        eligible = sized.filter(f"{self._budget(f'size + {self.max_edits}')} > 0")
        # Probing from the longer line of each pair is enough to find it.
        entries = self._keys(eligible, probe_longer=False)
        has_candidates = expr(
            "any(indexed) AND min(line_hash) < max(line_hash) AS meet"
        )
        shared_keys = materialize(
            entries.groupBy("key").agg(has_candidates).filter("meet").select("key")
        ).rows
        candidates, _ = split_by_bloom_filter(entries, "key", shared_keys)
        deduplicated = candidates.groupBy("line_hash", "line", "size").agg(
            expr("min(place) AS place")
        )
        return materialize(
            deduplicated.selectExpr("*", f"inline(array({_parity_sketches('line')}))")
        ).rows

    def _keys(self, lines: DataFrame, probe_longer: bool = True) -> DataFrame:
        """Return one row per join ``key`` used to probe for ``rest`` values of similar length under the previous key.

        At least one unchanged segment has no more edits than segments on either side of it, so segment ``i``
        from the nearer end shifts by at most ``i``. A key stays ``indexed`` if it is one of the line's own
        segments. ``start`` and ``width`` locate the substring.
        """
        edits = self.max_edits
        length_deltas = range(-edits, edits * probe_longer + 1)
        widths = ", ".join(
            _segment_width(f"rest_size + {delta}", edits) for delta in length_deltas
        )
        probes = []
        for segment in range(edits + 1):
            segments_after = edits - segment
            base_start = (
                f"{segment} * width"
                if segment <= segments_after
                else f"rest_size - {segments_after + 1} * width"
            )
            for shift in range(
                -min(segment, segments_after), min(segment, segments_after) + 1
            ):
                start = f"greatest({base_start} + {shift}, 0)"
                key = f"xxhash64(key, {segment}, {utf32_slice('wide', start, 'width')})"
                is_indexed = f"indexed AND {shift} = 0 AND width = own_width"
                probes.append(
                    f"named_struct('key', {key}, 'indexed', {is_indexed}, 'start', {start})"
                )
        passthrough_cols = [
            name for name in lines.columns if name not in ("key", "indexed")
        ]
        return (
            lines.selectExpr(
                "*", f"{to_utf32('rest')} AS wide", "length(rest) AS rest_size"
            )
            .selectExpr("*", f"{_segment_width('rest_size', edits)} AS own_width")
            .selectExpr("*", f"explode(array_distinct(array({widths}))) AS width")
            .selectExpr(
                *passthrough_cols, "width", f"inline(array({', '.join(probes)}))"
            )
            .filter("probing OR indexed")
        )

    def _tiled(self, entries: DataFrame) -> MaterializedTable:
        """Keep the entries that have a candidate match, assign each a ``tile``, and flag hot keys as ``crowded``."""
        key_stats = entries.groupBy("key").agg(
            expr("any(indexed) AND any(probing) AND count(*) > 1 AS meet"),
            expr(f"count(*) > {self.tile_lines} AS crowded"),
            expr(f"ceil(count_if(probing) / {self.tile_lines}) AS tiles"),
        )
        shared_keys, totals = materialize(
            key_stats.filter("meet").drop("meet"), crowds="count_if(crowded)"
        )
        tiled = sparse_join(entries, shared_keys, "key", spread="line_hash").withColumn(
            "tile", pmod("line_hash", "tiles")
        )
        return MaterializedTable(tiled, totals)

    def _measured(self, crowds: DataFrame, matched: DataFrame) -> MaterializedTable:
        """Return the hot-key groups that still have a ``probing`` line, with each group's common text stripped.

        Adds the probe-side (``down``) and index-side (``across``) tile counts and a ``large`` flag.
        """
        flagged = crowds.join(
            matched.selectExpr("place", "true AS settled"), "place", "left"
        ).withColumns(
            {
                "probing": expr("probing AND settled IS NULL"),
                "rest": expr("overlay(rest, '', start + 1, width)"),
            }
        )
        crowds = materialize(
            flagged.filter("probing OR indexed").drop("settled", "start")
        ).rows
        key_stats = crowds.groupBy("key").agg(
            expr(f"ceil(count_if(probing) / {self.tile_lines}) AS down"),
            expr(f"ceil(count_if(indexed) / {self.tile_lines}) AS across"),
            expr("every(width > 0) AS shrank"),
            expr("min(length(rest)) AS shortest"),
            expr(
                "array(min(rest), max(rest), min(reverse(rest)), max(reverse(rest))) AS ends"
            ),
        )
        active_stats = key_stats.filter("down > 0").selectExpr(
            "key",
            "down",
            "across",
            f"shrank AND least(down, across) > {FEW_TILES} AS large",
            f"{common_prefix_length('ends[0]', 'ends[1]')} AS head",
            f"{common_prefix_length('ends[2]', 'ends[3]')} AS tail",
            "shortest",
        )
        active_stats, totals = materialize(active_stats, large="count_if(large)")
        stripped_rest = expr(
            "substr(rest, head + 1, length(rest) - least(head + tail, shortest))"
        )
        with_stats = lookup_join(
            crowds.drop("width"), active_stats, "key", spread="line_hash"
        )
        return MaterializedTable(with_stats.withColumn("rest", stripped_rest), totals)

    def _worth_splitting(self, crowds: DataFrame) -> DataFrame:
        """Return the hot keys for which a split leaves at most ``MAX_GROWTH`` times as many candidate pairs."""
        pair_count = expr("double(count_if(probing)) * count_if(indexed) AS pairs")
        lines = crowds.selectExpr("key AS crowd", "key", "rest", "indexed", "probing")
        after = self._keys(lines).groupBy("crowd", "key").agg(pair_count).drop("key")
        before = (
            lines.groupBy("crowd")
            .agg(pair_count)
            .withColumn("pairs", -MAX_GROWTH * col("pairs"))
        )
        excess = after.union(before).groupBy("crowd").agg(expr("sum(pairs) AS excess"))
        return excess.filter("excess <= 0").selectExpr("crowd AS key")

    def _matched(self, probes: DataFrame, index: DataFrame) -> DataFrame:
        """Return the ``place`` of each probe that matches an earlier line with the same key and tile."""
        edits = self.max_edits
        budget = self._budget("greatest(a.size, b.size)")
        join_condition = expr(
            f"""
            a.key = b.key AND a.tile = b.tile AND abs(a.size - b.size) <= {edits}
            AND bit_count(a.pairs ^ b.pairs) <= {4 * edits} AND bit_count(a.triples ^ b.triples) <= {6 * edits}
            AND b.place < a.place AND {within_edit_distance("a.line", "b.line", edits, budget)}"""
        )
        return (
            probes.alias("a")
            .join(index.alias("b"), join_condition, "left_semi")
            .select("place")
        )


def _grid(probes: DataFrame, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides so that each probe shares one ``tile`` with every indexed line that has its key."""

    def replicate(df: DataFrame, copies_col: str, tile_expr: str) -> DataFrame:
        return df.selectExpr(
            "*", f"explode(sequence(0, {copies_col} - 1)) AS copy"
        ).withColumn("tile", expr(tile_expr))

    return (
        replicate(probes, "across", "pmod(line_hash, down) * across + copy"),
        replicate(index, "down", "copy * across + pmod(line_hash, across)"),
    )


def _segment_width(size: str, max_edits: int) -> str:
    """Return SQL for the segment width, rounded down to four significant bits so long lines need fewer probes."""
    width = f"int(({size}) DIV {max_edits + 1})"
    return f"({width} & shiftleft(-1, greatest(int(log2({width} + 0.5D)) - 3, 0)))"


def _parity_sketches(line: str) -> str:
    """Return SQL for 64-bit parity sketches of a line's character bigrams (``pairs``) and trigrams (``triples``).

    One edit flips at most 4 and 6 bits, respectively.
    """
    return f"""aggregate(
        split({line}, ''), named_struct('pairs', 0L, 'triples', 0L, 'last', '', 'before', ''),
        (s, next) -> named_struct(
            'pairs', s.pairs ^ shiftleft(1L, hash(s.last, next) & 63),
            'triples', s.triples ^ shiftleft(1L, hash(s.before, s.last, next) & 63),
            'last', next, 'before', s.last),
        s -> named_struct('pairs', s.pairs, 'triples', s.triples))"""
