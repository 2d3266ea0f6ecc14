"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Only the longest n-grams are counted directly. Each word starts one padded window, and a ROLLUP aggregates
the windows into counts for every shorter prefix, down to the total word count per language.

Most windows occur once, so they are losslessly pruned before the ROLLUP. They are shuffled in compressed
batches to buckets partitioned by prefix. Within a bucket, suffixes too rare to belong to a frequent phrase
are replaced with padding, and windows that become identical are merged.
"""

from fractions import Fraction
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, concat_ws, desc, expr

from closeout.llm.batches import map_slices, map_texts
from closeout.llm.language_id import UNDETERMINED
from closeout.llm.ranking import top_n_per_group
from closeout.llm.word_windows import Windows
from closeout.operators.joins import lookup_join, shuffle_partitions
from closeout.sources.scratch import materialize

# Limits on what a task holds in memory: bytes of text per slice, and approximate windows per bucket.
SLICE_BYTES = 2**22
BUCKET_WINDOWS = 2**20
# Maximum fan-out per shuffle pass, which keeps packed batches large. More buckets require extra passes.
FAN_OUT = 1024
# A prefix exceeding a quarter of an average bucket is hot and is also partitioned by the next word. Detection
# samples one in SAMPLE_STEP texts, plus every text of at least SAMPLE_STEP * SAMPLE_BYTES bytes.
SAMPLE_STEP = 256
SAMPLE_BYTES = 2**12
# Minimum share of windows for a hot prefix. Bounds how many prefixes of each length are broadcast.
MIN_HOT_SHARE = 2**-20

_PACKS = "bucket long, fields binary, times binary, origin long"


def mine_collocations(
    documents: DataFrame,
    *,
    max_words: int = 5,
    min_count: int = 100,
    absorption: float = 1.0,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` collocations per language as ``(lang, rank, phrase, a, l, r, n, score)``.

    Candidates are the phrases from ``count_phrases`` with at least two words. ``a`` is the candidate's count
    and ``n`` is the language's total word count. A split into parts with counts ``l`` and ``r`` scores
    ``floor(1000 * a * n / (l * r))`` in exact arithmetic. The lowest-scoring split is used, the earliest on ties.
    A candidate is dropped if it is contained in a longer one with at least ``absorption`` times its count.
    Ranks start at 1 and are ordered by descending score, descending count, then the phrase's UTF-8 bytes.

    Nulls, duplicates and long texts are handled as in ``count_phrases``. Languages without candidates are
    omitted, so empty input returns an empty result.
    """
    counts = materialize(
        count_phrases(documents, max_words=max_words, min_count=min_count)
    ).rows
    splits = counts.filter("size >= 2").selectExpr(
        "lang", "phrase", "times AS a", "size"
    )
    splits = splits.selectExpr("*", "explode(sequence(1, size - 1)) AS k").selectExpr(
        "lang",
        "phrase",
        "a",
        "k",
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - size) AS tail",
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        part_counts = counts.selectExpr(
            f"phrase AS {part_col}", "lang", f"times AS {count_col}"
        )
        splits = lookup_join(splits, part_counts, [part_col, "lang"], spread="phrase")
    totals = counts.filter("size = 0").selectExpr("lang", "times AS n")
    splits = materialize(
        lookup_join(splits, materialize(totals).rows, "lang", spread="phrase")
    ).rows

    ratio = Fraction(str(absorption))
    parts = splits.selectExpr(
        "lang", "a", "stack(2, head, l, tail, r) AS (phrase, times)"
    )
    absorbed = parts.filter(
        f"{_widen_count('a')} * {ratio.denominator} >= {_widen_count('times')} * {ratio.numerator}"
    )
    score = f"({_widen_count('a')} * {_widen_count('n')} * 1000) DIV ({_widen_count('l')} * {_widen_count('r')}) AS score"
    min_splits = splits.groupBy("lang", "phrase").agg(
        expr(f"min(struct({score}, k, a, l, r, n)) AS cut")
    )
    collocations = min_splits.join(absorbed, ["lang", "phrase"], "left_anti").select(
        "lang", "phrase", "cut.*"
    )
    ranked = top_n_per_group(
        collocations, "lang", [desc("score"), desc("a"), asc("phrase")], top
    )
    return ranked.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def count_phrases(
    documents: DataFrame, *, max_words: int = 5, min_count: int = 100
) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns ``(lang, phrase, size, times)``. Counts are exact, grouped by ``lang`` (null becomes ``und``), and
    include overlapping occurrences. A-Z are lowercased. Words are delimited by spaces and tabs, and phrases by
    ``word_windows.SEGMENT_DELIMITERS``. The empty phrase (size 0) holds the language's total word count, even
    if it is below ``min_count``.

    Texts are never truncated, null and empty texts contribute nothing, and duplicate rows are each counted.
    Columns other than ``text`` and ``lang`` are ignored. Empty input returns no rows.
    """
    if max_words < 1:
        raise ValueError("max_words must be at least 1")
    texts = documents.filter("text IS NOT NULL").selectExpr(
        "make_valid_utf8(string(text)) AS text",
        f"make_valid_utf8(coalesce(string(lang), '{UNDETERMINED}')) AS lang",
    )
    word_cols = [f"word_{position}" for position in range(max_words)]
    prefixes = _count_windows(texts, word_cols, min_count).rollup("lang", *word_cols)
    counts = prefixes.agg(
        expr("sum(times) AS times"),
        expr(f"{max_words} - bit_count(grouping_id()) AS size"),
    )
    is_unpadded = f"size = array_size(array_compact(array({', '.join(word_cols)})))"
    frequent = counts.filter(f"(times >= {min_count} OR size = 0) AND {is_unpadded}")
    return frequent.select(
        "lang", concat_ws(" ", *word_cols).alias("phrase"), "size", "times"
    )


def _count_windows(texts: DataFrame, word_cols: list[str], min_count: int) -> DataFrame:
    """Return window counts as ``(lang, *word_cols, times)``, with rare suffixes replaced by padding."""
    width = len(word_cols)
    num_buckets, hot_prefixes = _plan_buckets(texts, width)
    hot_prefixes = texts.sparkSession.sparkContext.broadcast(hot_prefixes)
    num_passes = ceil(log(num_buckets, FAN_OUT))
    fan_out = ceil(num_buckets ** (1 / num_passes))

    def partition_windows(
        windows: Windows, depth: int, origin: int
    ) -> dict[str, pa.Array]:
        packed = windows.pack(fan_out**depth, hot_prefixes.value)
        return packed | {"origin": pa.repeat(origin, len(packed["bucket"]))}

    def partition_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        windows = Windows.of_texts(
            batch["text"], batch["lang"], np.ones(len(batch), np.int64), width
        )
        return partition_windows(windows, 1, TaskContext.get().partitionId())

    def split_buckets(packed: DataFrame, depth: int) -> DataFrame:
        # Split each bucket by source partition, which is deterministic across task retries.
        parts = packed.withColumn(
            "origin", col("origin") % fan_out ** (num_passes - depth + 1)
        )
        return parts.groupBy("bucket", "origin").applyInArrow(
            lambda key, part: pa.table(
                partition_windows(
                    Windows.unpack(part, width).merged(), depth, key[1].as_py()
                )
            ),
            _PACKS,
        )

    def count_bucket(bucket: pa.Table) -> pa.Table:
        windows = Windows.unpack(bucket, width).without_rare_endings(
            min_count, hot_prefixes.value
        )
        return pa.table(windows.spelt_out(), ["lang", *word_cols, "times"])

    packed = map_slices(texts, "text", partition_batch, _PACKS, SLICE_BYTES)
    for depth in range(2, num_passes + 1):
        packed = split_buckets(packed, depth)
    schema = ", ".join(
        [*(f"{name} string" for name in ("lang", *word_cols)), "times long"]
    )
    return packed.groupBy("bucket").applyInArrow(count_bucket, schema)


def _plan_buckets(texts: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Return the bucket count and the sorted hashes of the hot prefixes. Both affect performance only."""

    def estimate_prefix_counts(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        windows = Windows.of_texts(
            batch["text"], batch["lang"], batch["step"].to_numpy(), width
        )
        return {
            "prefix": np.concatenate(list(windows.prefix_hashes())).view(np.int64),
            "times": np.tile(windows.times, width),
        }

    step = f"greatest({SAMPLE_STEP} DIV (octet_length(text) DIV {SAMPLE_BYTES} + 1), 1) AS step"
    sample = texts.selectExpr("*", step).filter("rand(0) * step < 1")
    prefixes = (
        map_texts(sample, estimate_prefix_counts, "prefix long, times long")
        .groupBy("prefix")
        .sum("times")
    )
    prefixes, totals = materialize(
        prefixes.toDF("prefix", "times"), windows=f"coalesce(sum(times), 0) DIV {width}"
    )
    num_buckets = max(
        ceil(totals["windows"] / BUCKET_WINDOWS),
        2 * shuffle_partitions(texts.sparkSession),
    )
    hot_prefixes = prefixes.filter(
        col("times") > totals["windows"] * max(1 / (4 * num_buckets), MIN_HOT_SHARE)
    )
    return num_buckets, np.sort(
        hot_prefixes.select("prefix").toArrow()["prefix"].to_numpy().view(np.uint64)
    )


def _widen_count(count: str) -> str:
    """Return SQL that casts a count to a decimal, so that the product of two counts is exact."""
    return f"CAST({count} AS DECIMAL(17))"
