"""Exact Jaccard similarity self-join of documents on their word shingles, using a signature tree.

Each distinct shingle set that could have a match is a leaf of a corpus-wide tree, ordered so that similar
sets are adjacent. A node stores the bitwise OR of its leaves' token bitmaps and the range of their sizes.
The tree is partitioned into task-sized subtrees. A bitmap for a whole subtree would be saturated, so its
root is stored as Spark rows: one node per rare shingle, covering the leaves that contain it. Leaves are
equi-joined to those nodes, and a set is shuffled to another subtree only if its overlap upper bound with
one of them reaches the threshold. Each subtree pair is then traversed in one task, which prunes node
pairs in the same way (see ``signature_tree``).

Links (similar pairs) are never materialized as rows: a task returns one row per set, with a link count and
one connected set. A near-duplicate cluster can span many subtrees. These are first compared only with their
neighbours, which connects the cluster, and then only where they contain sets that are not yet connected.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    struct,
    xxhash64,
)

from closeout.llm.batches import from_blobs, map_texts
from closeout.llm.rows import join_by_id, pack, row_hash, select_texts, unpack
from closeout.llm.shingle_sets import SIGNATURE_WORDS, ShingleSets, rare_prefixes
from closeout.llm.signature_tree import similar_pairs
from closeout.operators.graph import connected_components
from closeout.operators.joins import lookup_join, sparse_join
from closeout.operators.numbering import with_exclusive_prefix_sum
from closeout.sources.scratch import MaterializedTable, materialize

SUBTREE_SHINGLES = 2**19
# Maximum leaves per subtree, however short the texts are.
SUBTREE_LEAVES = 1024
# If at most this many subtrees share a rare shingle, comparing all pairs is cheaper than running two passes.
FEW_SUBTREES = 8
# Otherwise, a task handles at most one block of this many subtrees, or the first subtree of each block.
BLOCK_SUBTREES = 4096

# The ``audience`` join key selects the leaves a node is compared with: one subtree (its id), all leaves
# (_EVERYONE), or one salted block of the most common set (_COMMONEST and below).
_EVERYONE, _COMMONEST = -1, -2


def find_jaccard_components(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    subtree_shingles: int = SUBTREE_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row, plus ``n_links`` if ``count_links`` is set.

    Words are split on ASCII whitespace, with A-Z lowercased. Each text becomes a set of shingles of
    ``shingle_words`` words, compared by 64-bit hash; a shorter text is a single shingle. Two rows are linked
    if their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and ``n_links`` is the number of other rows directly linked to this one. Counting links requires
    comparing all pairs of distinct near-duplicates in a cluster; finding components does not.

    Texts are never truncated. Null texts and texts without words have no links. Rows with a null id have no
    links and a null component. Duplicate rows link to each other. Different texts with the same id share a
    component and a link count. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and a shingle needs at least one word"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    members, totals = _group_identical_sets(select_texts(documents), shingle_words)
    texts = select_texts(documents).dropna()

    duplicate_flags = members.groupBy("doc_id").agg(
        expr("every(doc_id <> set_id) AS is_copy")
    )
    canonical_texts = join_by_id(
        texts,
        materialize(duplicate_flags.filter("is_copy").select("doc_id")).rows,
        "left_anti",
    )
    sets = members.filter("doc_id = set_id AND digest IS NOT NULL").distinct()
    prefixes = rare_prefixes(
        canonical_texts, sets, totals["shingles"] or 0, shingle_words, ratio
    )
    leaves = materialize(prefixes.join(sets, "doc_id")).rows
    paired, totals = _pair_subtrees(
        leaves, subtree_shingles, ratio, exhaustive=count_links
    )
    components = _remap_set_ids(
        members, materialize(_traverse(texts, paired, shingle_words, ratio)).rows
    )
    if totals["unfinished"]:
        components = materialize(components.drop("links")).rows
        assignments = components.selectExpr("doc_id", "digest", "set_id").distinct()
        pending = (
            paired.filter("unfinished")
            .drop("set_id")
            .join(assignments, ["doc_id", "digest"])
            .select(leaves.columns)
        )
        by_component = pending.withColumn("anchor", struct("set_id", "anchor"))
        paired, totals = _pair_subtrees(
            by_component, subtree_shingles, ratio, exhaustive=True
        )
        if totals["leaves"]:
            components = _remap_set_ids(
                components,
                materialize(_traverse(texts, paired, shingle_words, ratio)).rows,
            )

    n_links = ["copies - 1 + coalesce(links, 0) AS n_links"] if count_links else []
    return components.selectExpr(
        "doc_id", "n_shingles", "set_id AS component_id", *n_links
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each component from ``find_jaccard_components``.

    All columns are preserved. If several rows share that id, one is kept. Texts without words are all kept.
    Rows with a null id are dropped.
    """
    components = find_jaccard_components(documents, count_links=False, **options)
    keep_flags = components.groupBy("doc_id").agg(
        expr("every(doc_id = component_id) AS stays"), expr("count(*) AS n")
    )
    affected_ids, totals = materialize(
        keep_flags.filter("NOT stays OR n > 1"), repeated="count_if(stays)"
    )
    rows = pack(documents, doc_id=col("doc_id"), content=row_hash(documents)).filter(
        "doc_id IS NOT NULL"
    )
    deduplicated = join_by_id(rows, affected_ids, "left_anti").select("row")
    if totals["repeated"]:
        duplicates = join_by_id(rows, affected_ids.filter("stays"), "left_semi")
        deduplicated = deduplicated.union(
            duplicates.groupBy("doc_id")
            .agg(expr("min_by(row, content) AS row"))
            .select("row")
        )
    return unpack(deduplicated)


def _group_identical_sets(texts: DataFrame, width: int) -> MaterializedTable:
    """Return each row's shingle set size and digest, the number of rows sharing it, and their lowest id as ``set_id``."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], width)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes,
            "digest": sets.digests(),
        }

    fingerprints = map_texts(
        texts, fingerprint_batch, "doc_id long, n_shingles long, digest binary"
    )
    valid_digest = expr("IF(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
    fingerprints = materialize(fingerprints.withColumn("digest", valid_digest)).rows
    digest_counts = (
        fingerprints.dropna()
        .groupBy("digest")
        .agg(expr("min(doc_id) AS set_id"), expr("count(*) AS copies"))
    )
    members = lookup_join(
        fingerprints,
        digest_counts.filter("copies > 1"),
        "digest",
        "left",
        spread="doc_id",
    )
    return materialize(
        members.withColumns(
            {
                "set_id": coalesce("set_id", "doc_id"),
                "copies": expr("coalesce(copies, 1)"),
            }
        ),
        shingles="sum(IF(doc_id = set_id, n_shingles, 0))",
    )


def _pair_subtrees(
    leaves: DataFrame, subtree_shingles: int, threshold: Fraction, exhaustive: bool
) -> MaterializedTable:
    """Assign each leaf a position (``place``), a ``subtree``, and the candidate subtrees to compare (``partners``).

    A candidate subtree has a node that shares a rare shingle with the leaf under a different ``set_id`` and
    could reach the threshold. Unless ``exhaustive`` is set, hot shingles are checked only in neighbouring
    subtrees, and their leaves are flagged as ``unfinished``.
    """
    weight = f"greatest(n_shingles, {subtree_shingles // SUBTREE_LEAVES})"
    positioned = with_exclusive_prefix_sum(
        leaves, "place", weight, "anchor", "n_shingles", "digest"
    )
    positioned = positioned.withColumn("subtree", expr(f"place DIV {subtree_shingles}"))
    leaf_ranks = positioned.selectExpr("*", "explode(prefix) AS rank")
    leaf_ranks = sparse_join(
        leaf_ranks, _find_hot_ranks(leaf_ranks), "rank", "left", spread="place"
    )
    bitmap = ", ".join(f"bit_or(signature[{word}])" for word in range(SIGNATURE_WORDS))
    nodes = leaf_ranks.groupBy(
        "rank", "commonest", "blocks", expr("subtree AS other")
    ).agg(
        expr("IF(min(set_id) = max(set_id), min(set_id), NULL) AS only_set"),
        expr("min(n_shingles) AS smallest"),
        expr("max(n_shared) AS largest"),
        expr(f"array({bitmap}) AS bitmap"),
    )
    keyed_leaves, keyed_nodes = (
        _key_all_pairs(leaf_ranks, nodes)
        if exhaustive
        else _key_by_neighbours(leaf_ranks, nodes)
    )
    is_candidate = f"NOT only_set <=> set_id AND {_may_match(threshold)}"
    candidates = (
        keyed_leaves.join(keyed_nodes.drop("commonest", "blocks"), ["rank", "audience"])
        .groupBy("place")
        .agg(
            expr(f"collect_set(IF({is_candidate}, other, NULL)) AS partners"),
            expr("any(audience >= 0) AS unfinished"),
        )
    )
    paired = positioned.join(
        candidates.filter("size(partners) > 0 OR unfinished"), "place"
    )
    return materialize(paired, leaves="count(*)", unfinished="count_if(unfinished)")


def _find_hot_ranks(leaf_ranks: DataFrame) -> DataFrame:
    """Return the ranks found in many subtrees, with their most common set id (``commonest``) and number of ``blocks``."""
    counts = (
        leaf_ranks.groupBy("rank", "subtree")
        .agg(expr("min(set_id) AS set_id"))
        .groupBy("rank", "set_id")
        .count()
    )
    rank_stats = counts.groupBy("rank").agg(
        expr("sum(count) AS subtrees"), expr("max_by(set_id, count) AS commonest")
    )
    hot_ranks = rank_stats.filter(f"subtrees > {FEW_SUBTREES}")
    return materialize(
        hot_ranks.selectExpr(
            "rank", "commonest", f"ceil(subtrees / {BLOCK_SUBTREES}) AS blocks"
        )
    ).rows


def _key_by_neighbours(
    leaves: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add the ``audience`` join key to both sides, limiting hot-rank nodes to their own and neighbouring subtrees."""

    def with_neighbours(rows: DataFrame, partition_by: str) -> DataFrame:
        window_spec = f"OVER (PARTITION BY {partition_by} ORDER BY other)"
        return rows.selectExpr(
            *nodes.columns,
            f"array(lag(other) {window_spec}, lead(other) {window_spec}) AS near",
        )

    block_nodes = with_neighbours(
        nodes.filter("commonest IS NOT NULL"), f"rank, other DIV {BLOCK_SUBTREES}"
    )
    keyed_nodes = (
        block_nodes.selectExpr(
            *nodes.columns, "explode(array_append(near, other)) AS audience"
        )
        .union(
            with_neighbours(block_nodes.filter("near[0] IS NULL"), "rank").selectExpr(
                *nodes.columns, "explode(near)"
            )
        )
        .union(nodes.filter("commonest IS NULL").selectExpr("*", f"{_EVERYONE}L"))
    )
    return (
        leaves.selectExpr(
            "*", f"IF(commonest IS NULL, {_EVERYONE}, subtree) AS audience"
        ),
        keyed_nodes,
    )


def _key_all_pairs(leaves: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add the ``audience`` join key to both sides, pairing every leaf with every node of the same rank.

    Pairs in which both sides contain only the rank's most common set are skipped.
    """
    leaf_key = f"IF(set_id = commonest, {_COMMONEST} - subtree % blocks, {_EVERYONE}) AS audience"
    last_key = f"{_EVERYONE} - IF(only_set <=> commonest, 0, coalesce(blocks, 0))"
    node_keys = f"explode(sequence({_EVERYONE}L, {last_key})) AS audience"
    return leaves.selectExpr("*", leaf_key), nodes.selectExpr("*", node_keys)


def _may_match(threshold: Fraction) -> str:
    """Return a SQL predicate for whether a leaf could reach the threshold with any set in a node.

    Each signature bit missing from the node's bitmap lowers the overlap upper bound by one shingle.
    """
    missing_bits = " + ".join(
        f"bit_count(signature[{word}] & ~bitmap[{word}])"
        for word in range(SIGNATURE_WORDS)
    )
    max_overlap, (numerator, denominator) = (
        f"least(n_shared - ({missing_bits}), largest)",
        threshold.as_integer_ratio(),
    )
    leaf_condition = f"{max_overlap} * {denominator} >= n_shingles * {numerator}"
    return f"{leaf_condition} AND {max_overlap} * {denominator + numerator} >= (n_shingles + smallest) * {numerator}"


def _traverse(
    texts: DataFrame, leaves: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``(set_id, root, links)`` for each set and each subtree pair in which it has a link."""

    def with_tokens(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], width)
        passthrough_cols = {
            name: batch[name]
            for name in ("set_id", "copies", "place", "subtree", "partners")
        }
        return passthrough_cols | {
            "tokens": sets.blobs(),
            "is_leaf": pc.equal(sets.digests(), batch["digest"]),
        }

    def find_links(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by("place")
        ids, copies, subtree = (
            pair[name].to_numpy() for name in ("set_id", "copies", "subtree")
        )
        sizes = pc.binary_length(pair["tokens"]).to_numpy().astype(np.int64) // 8
        split = int(np.searchsorted(subtree, subtree[-1])) or None
        # If one of two distinct subtrees contributed no rows, there is nothing to compare.
        is_one_sided = split is None and pair["low"][0] != pair["high"][0]
        tokens = from_blobs(pair["tokens"], np.uint64)
        a, b = (
            np.empty((2, 0), int)
            if is_one_sided
            else similar_pairs(tokens, sizes, split, threshold)
        )
        links = (
            np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        ).astype(np.int64)
        return pa.table(
            {
                "set_id": ids,
                "root": ids[_find_component_roots(len(ids), a, b)],
                "links": links,
            }
        ).filter(links > 0)

    leaves = leaves.filter("size(partners) > 0")
    leaves = leaves.select(
        "doc_id", "digest", "set_id", "copies", "place", "subtree", "partners"
    )
    leaf_texts = (
        join_by_id(texts, leaves)
        .withColumn("content", xxhash64("text"))
        .dropDuplicates(["place", "content"])
    )
    schema = "set_id long, copies long, place long, subtree long, partners array<long>, tokens binary, is_leaf boolean"
    replicated = (
        map_texts(leaf_texts, with_tokens, schema)
        .filter("is_leaf")
        .withColumn("other", explode("partners"))
    )
    pairs = replicated.withColumns(
        {"low": least("subtree", "other"), "high": greatest("subtree", "other")}
    )
    return (
        pairs.drop("partners")
        .groupBy("low", "high")
        .applyInArrow(find_links, "set_id long, root long, links long")
    )


def _find_component_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest index in each index's connected component, given the edges ``(a, b)``."""
    roots = np.arange(count)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _remap_set_ids(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Map each ``set_id`` to the smallest in its component and add its ``links``, using the traversal output ``found``."""
    edges = (
        found.filter("set_id <> root")
        .selectExpr("set_id AS src", "root AS dst")
        .distinct()
    )
    nodes = connected_components(edges).withColumnRenamed("node", "set_id")
    min_ids = nodes.groupBy("component").agg(expr("min(set_id) AS smallest"))
    combined = lookup_join(nodes, min_ids, "component", spread="set_id").unionByName(
        found, allowMissingColumns=True
    )
    set_stats = combined.groupBy("set_id").agg(
        expr("min(smallest) AS smallest"), expr("sum(links) AS links")
    )
    joined = lookup_join(rows, set_stats, "set_id", "left", spread="doc_id")
    return joined.withColumn("set_id", coalesce("smallest", "set_id")).drop("smallest")
