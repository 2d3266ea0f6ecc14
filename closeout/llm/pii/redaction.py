"""Redact PII from a corpus with a fitted detector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from closeout.functions.sql_text import text
from closeout.llm.pii.candidates import KINDS, with_span_offsets, generate_candidates
from closeout.llm.pii.model import Detector
from closeout.llm.rows import pack, unpack
from closeout.llm.sql_strings import let, from_utf32, utf32_slice, to_utf32
from closeout.operators.joins import sparse_join
from closeout.sources.scratch import materialize

# Rows with the same text share the same spans, so the join key is a pair of hashes of the text.
_TEXT_KEY = {"text_hash": "xxhash64(string(text))", "text_check": "crc32(string(text))"}


def redact(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add the detected PII ``spans`` and the ``redacted`` text to every row.

    A span is ``(start, end, kind, certain, score)``, with end-exclusive offsets in code points. Spans are sorted
    by start. Well-formed emails, IPv4 addresses, card numbers and international phone numbers are ``certain``
    and always kept, even if they overlap. Any other candidate is kept if its score meets the threshold for its
    kind and no other span contains it. Among spans with equal offsets, certain ones take precedence, then the
    highest score. In ``redacted``, each group of overlapping spans is replaced by the first one's kind, such as
    ``[EMAIL]``.

    Texts are scanned in full, regardless of length. A null text has no spans and stays null. A row's result
    depends only on its text, so ids may be null or duplicated. Existing columns with the output names are
    overwritten, and an empty input gives an empty result.
    """
    join_key = {name: F.expr(expr) for name, expr in _TEXT_KEY.items()}
    texts_df = documents.select(col("text").cast("string")).withColumns(join_key)
    spans_df = materialize(_select_spans(generate_candidates(texts_df), detector)).rows
    joined_df = sparse_join(
        pack(documents, **join_key),
        spans_df,
        list(join_key),
        "left",
        spread="spark_partition_id()",
    )

    gap_expr = from_utf32(utf32_slice("wide", "span.reach", "span.start - span.reach"))
    replacement_expr = f"concat({gap_expr}, '[', upper(span.kind), ']')"
    segments_expr = (
        f"transform(found, span -> IF(span.start < span.reach, '', {replacement_expr}))"
    )
    suffix_expr = from_utf32(
        utf32_slice("wide", "array_max(found.end)", "length(row.text)")
    )
    redacted_expr = let(
        "wide",
        to_utf32("row.text"),
        f"concat(array_join({segments_expr}, ''), {suffix_expr})",
    )
    spans_expr = "transform(found, span -> struct(span.start, span.end, span.kind, span.certain, span.score))"
    result_df = joined_df.selectExpr(
        "row",
        f"coalesce({spans_expr}, array()) AS spans",
        f"IF(found IS NULL, row.text, {redacted_expr}) AS redacted",
    )
    return unpack(result_df, "spans", "redacted")


def _select_spans(candidates: DataFrame, detector: Detector) -> DataFrame:
    """Collect accepted spans into ``found`` for each text that has any. ``reach`` is the max end of preceding spans."""
    threshold_cases = " ".join(
        f"WHEN {text(kind)} THEN {detector.thresholds.get(kind, 2.0)}D"
        for kind in KINDS
    )
    score_expr = f"IF(certain, 1, {detector.score}) AS score"
    scored_df = candidates.selectExpr(
        *_TEXT_KEY, "generator", "number", "gap", "size", "kind", "certain", score_expr
    )
    # Deduplicate first, so a window partition never holds candidates from more than one copy of a text.
    with_offsets_df = with_span_offsets(
        scored_df.distinct().repartition(*_TEXT_KEY), *_TEXT_KEY
    )
    window_spec = f"PARTITION BY {', '.join(_TEXT_KEY)} ORDER BY start, `end` DESC, certain DESC, score DESC, generator"
    accepted_df = with_offsets_df.filter(
        f"certain OR score >= CASE kind {threshold_cases} END"
    ).selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) AS place",
        f"coalesce(max(`end`) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS reach",
    )
    sorted_spans = F.expr(
        "sort_array(collect_list(struct(place, start, `end`, kind, certain, score, reach))) AS found"
    )
    return (
        accepted_df.filter("certain OR `end` > reach")
        .groupBy(*_TEXT_KEY)
        .agg(sorted_spans)
    )
