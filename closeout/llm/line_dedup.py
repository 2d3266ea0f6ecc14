"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark functions.

Exact duplicates are detected by hash, and near duplicates by the segment join in ``edit_join``.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, struct, xxhash64

from closeout.llm.edit_join import EditJoin
from closeout.llm.rows import pack, unpack
from closeout.llm.sql_strings import let
from closeout.operators.joins import lookup_join, sparse_join
from closeout.sources.scratch import materialize

# Segments shared by many lines (hot keys) are joined in tiles of about this many lines per side.
TILE_LINES = 1024
# Lines are keyed by two hashes, and documents by id and text hash.
_LINE_KEY = ["line_hash", "line_check"]
_DOCUMENT_KEY = ["doc", "version"]
_MAX_EDITS = 15


def dedup_lines(
    documents: DataFrame,
    *,
    max_edits: int = 2,
    edit_share: float = 0.1,
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` (the original line count) and ``n_removed``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last) and position. A line is removed if any
    earlier line, removed or not, is within the Levenshtein distance threshold, measured in code points. For all
    lengths, the threshold is ``edit_share`` of the longer line, rounded down and capped at ``max_edits``.
    By default two lines may differ in one character out of ten; with a share of 1, only ``max_edits`` applies,
    even to the shortest lines. Blank lines are always kept.

    Lines are compared in full regardless of length. A null text stays null and has no lines; a text with all
    lines removed becomes empty. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by hash. Input columns with the same names as the outputs are
    overwritten. Empty input yields empty output.
    """
    if not 0 <= max_edits <= _MAX_EDITS or not 0 <= edit_share <= 1:
        raise ValueError(
            f"max_edits must be from 0 to {_MAX_EDITS}, and edit_share from 0 to 1"
        )
    packed = pack(
        documents,
        doc=expr(f"coalesce(bigint(doc_id), {2**63 - 1}L)"),
        version=F.hash("text"),
    )
    lines = (
        packed.selectExpr(
            *_DOCUMENT_KEY, r"posexplode(split(row.text, '\n')) AS (line_no, line)"
        )
        .filter(r"line RLIKE '\\S'")
        .withColumns({"line_hash": xxhash64("line"), "line_check": crc32("line")})
        .withColumn("place", struct(*_DOCUMENT_KEY, "line_no"))
    )
    occurrences = materialize(lines.select(*_LINE_KEY, "place")).rows
    line_stats = occurrences.groupBy(*_LINE_KEY).agg(
        expr("min(place) AS first"), expr("count(*) AS times")
    )
    duplicates = materialize(line_stats.filter("times > 1").drop("times")).rows
    removed = (
        lookup_join(occurrences, duplicates, _LINE_KEY, spread="place")
        .filter("place > first")
        .select("place.*")
    )
    if max_edits:
        edit_join = EditJoin(
            max_edits, Fraction(edit_share).limit_denominator(10**6), tile_lines
        )
        for near_duplicates in edit_join.near_repeats(lines):
            removed = removed.union(near_duplicates.select("place.*"))

    removed_by_doc = materialize(
        removed.groupBy(*_DOCUMENT_KEY).agg(expr("collect_set(line_no) AS removed"))
    ).rows
    retained_lines_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    deduped_text_expr = let(
        "lines", r"split(row.text, '\n')", rf"array_join({retained_lines_expr}, '\n')"
    )
    results = sparse_join(
        packed, removed_by_doc, _DOCUMENT_KEY, "left", spread="spark_partition_id()"
    ).selectExpr(
        "row",
        f"IF(removed IS NULL, row.text, {deduped_text_expr}) AS text",
        r"bigint(coalesce(octet_length(row.text) - octet_length(replace(row.text, '\n')) + 1, 0)) AS n_lines",
        "bigint(coalesce(array_size(removed), 0)) AS n_removed",
    )
    return unpack(results, "text", "n_lines", "n_removed")
