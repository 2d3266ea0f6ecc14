"""Mix sources to target weights using systematic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    xxhash64,
)

from closeout.llm.rows import pack, row_hash, unpack
from closeout.llm.words import WHITESPACE_WORD_PATTERN
from closeout.operators.joins import lookup_join
from closeout.operators.numbering import repeat_rows, with_row_number
from closeout.sources.scratch import materialize

# Null-safe join key for the source name.
_SOURCE_KEY = "coalesce(concat('=', string(source)), '') AS source_key"
# Up to this many copies of a row are exploded within its partition; more are distributed across the cluster.
_COPIES_IN_PLACE = 1_000


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling through ``pattern`` over sources in code point order, nulls last."""
    sources = documents.selectExpr("string(source) AS source").distinct()
    ranked = with_row_number(sources, "position", asc_nulls_last("source"))
    weights = array(*(lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source",
        weights[((col("position") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the per-row sampling plan: ``(doc_id, size, source_size, target, taken, source, copies, content)``.

    Sizes are word counts, split on ASCII whitespace. ``budget`` times the total word count is allocated to sources
    by ``weights`` (``source``, ``weight``). Each ``target`` is capped at ``max_repeats`` times its source's size,
    and the excess is redistributed to the other sources by weight.

    Each document's expected number of copies is ``target / source_size``. These values are summed cumulatively
    per source from a random offset, and a document is emitted once for each integer that the sum crosses.
    Documents are sorted by size, so the words ``taken`` from a source differ from its target by less than
    its longest document. The result depends on the rows and the seed, not on partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled. Null texts and texts
    without words have size 0 and no copies. Duplicate rows and rows without an id are sampled individually.
    Other columns affect only ``content``, the row hash used as a tiebreaker. Empty input yields empty output.
    """
    word_count = coalesce(
        regexp_count(col("text").cast("string"), lit(WHITESPACE_WORD_PATTERN)), lit(0)
    ).cast("long")
    doc_sizes = documents.select(
        "doc_id",
        expr(_SOURCE_KEY),
        word_count.alias("size"),
        row_hash(documents).alias("content"),
    )
    doc_sizes, metrics = materialize(doc_sizes, words="coalesce(sum(size), 0)")
    ordered = with_row_number(
        doc_sizes,
        "position",
        "source_key",
        "size",
        xxhash64(lit(seed), "content"),
        "doc_id",
    )

    source_sizes = ordered.groupBy("source_key").agg(
        expr("sum(size) AS source_size"), expr("min(position) AS first")
    )
    source_weights = weights.groupBy(expr(_SOURCE_KEY)).agg(
        expr("max(weight) AS weight")
    )
    weight = expr("CAST(greatest(weight, 0) AS DECIMAL(28, 12))")
    sources = materialize(
        source_sizes.join(source_weights, "source_key", "left").withColumn(
            "weight", weight
        )
    ).rows
    # Use decimals to keep the cumulative sums exact regardless of source size.
    rates = _with_targets(sources, budget * metrics["words"], max_repeats).selectExpr(
        "*",
        "CAST(coalesce(try_divide(target, source_size), 0) AS DECIMAL(16, 12)) AS expected",
        f"CAST(pmod(xxhash64({seed}, source_key), 1000000000) / 1E9 AS DECIMAL(12, 12)) AS offset",
    )
    cumulative_expr = "(position - first + 1) * expected + offset"
    copies = expr(
        f"IF(size > 0, bigint(floor({cumulative_expr}) - floor({cumulative_expr} - expected)), 0L)"
    )
    sampled = lookup_join(ordered, rates, "source_key", spread="position").withColumn(
        "copies", copies
    )
    return sampled.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "IF(source_key = '', NULL, substr(source_key, 2)) AS source",
        "copies",
        "content",
    )


def mix_sources(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Replicate each row, with all its columns, by the number of copies that ``plan_mix`` assigns to it.

    Null texts and texts without words are dropped, long texts are not truncated, and copy counts of duplicate rows
    are summed. Other columns may have any name and contain nulls. Empty input yields empty output.
    """
    plan = plan_mix(documents, weights, **options).filter("copies > 0")
    # Joining on plain columns reuses the deduplication shuffle, so the texts are shuffled only once.
    join_keys = ["row_id", "content"]
    row_id = expr("coalesce(string(doc_id), '')")
    copy_counts = (
        plan.withColumn("row_id", row_id)
        .groupBy(join_keys)
        .agg(expr("sum(copies) AS copies"))
    )
    copy_counts, metrics = materialize(copy_counts, most="coalesce(max(copies), 0)")
    sampled = (
        pack(documents, row_id=row_id, content=row_hash(documents))
        .dropDuplicates(join_keys)
        .join(copy_counts, join_keys)
    )
    if metrics["most"] > _COPIES_IN_PLACE:
        return unpack(repeat_rows(sampled, "copies", "copy", key="content"))
    return unpack(sampled.withColumn("copy", expr("explode(sequence(1, copies))")))


def _with_targets(sources: DataFrame, words: float, max_repeats: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    cap_expr = f"{float(max_repeats)}D * source_size"
    words_per_weight = 0.0
    prev_n_capped = None
    while True:
        is_capped = f"{cap_expr} <= {words_per_weight}D * weight"
        n_capped, capped_size, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(IF({is_capped}, source_size, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", expr(f"least({cap_expr}, {words_per_weight}D * weight)")
            )
        prev_n_capped = n_capped
        words_per_weight = max(
            words_per_weight,
            (words - max_repeats * capped_size) / float(uncapped_weight),
        )
