"""Tests for sharding: extendible hashing invariants and a write/read round trip."""

from collections import Counter
from random import Random

from closeout.llm import sharding
from closeout.llm.rows import row_hash
from closeout.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_corpus_df, sort_rows, collect_sorted

MAX_SHARD_SIZE = 2_000


def rows(count=600):
    random = Random(5)
    texts = [
        (n, "é" * random.randrange(80) if n % 3 else "a third are copies")
        for n in range(count)
    ]
    return [*texts, (None, "no id"), (-1, None), (-2, ""), (-3, "x" * 50_000), texts[1]]


def assert_valid_shards(sharded_rows):
    """Assert that multi-row shards fit the size limit, no shards are nested, and only oversized buckets were split."""
    bucket_bytes, row_counts = Counter(), Counter()
    for row in sharded_rows:
        assert row.n_bytes == len((row.text or "").encode())
        assert row.shard_depth == row.shard_id.bit_length() - 1
        for shift in range(row.shard_depth + 1):
            bucket_bytes[row.shard_id >> shift] += row.n_bytes
            row_counts[row.shard_id >> shift] += 1
    for row in sharded_rows:
        assert row.shard_bytes == bucket_bytes[row.shard_id]
        assert row.shard_bytes <= MAX_SHARD_SIZE or row_counts[row.shard_id] == 1
        assert not row_counts[2 * row.shard_id] and not row_counts[2 * row.shard_id + 1]
        assert bucket_bytes[row.shard_id // 2] > MAX_SHARD_SIZE


def test_writes_every_row_once_with_one_file_per_shard(spark, tmp_path):
    written_df = write_shards(
        make_corpus_df(spark, rows()),
        str(tmp_path / "shards"),
        max_bytes=MAX_SHARD_SIZE,
    )
    sharded_rows = written_df.collect()
    assert_valid_shards(sharded_rows)
    assert collect_sorted(written_df, "doc_id", "text") == sort_rows(rows())
    assert {(row["a.b"], row.tags["k"]) for row in sharded_rows} == {("extra", 1)}
    assert len(list(tmp_path.rglob("*.parquet"))) == len(
        {row.shard_id for row in sharded_rows}
    )


def test_shards_match_recursive_bucket_splitting(spark):
    def split_bucket(bucket, prefix):
        if len(bucket) <= 1 or sum(row.n_bytes for row in bucket) <= MAX_SHARD_SIZE:
            return [(row.shard_id, int(f"1{prefix}", 2)) for row in bucket]
        children = {
            bit: [
                row for row in bucket if f"{row.bits % 2**64:064b}"[len(prefix)] == bit
            ]
            for bit in "01"
        }
        return [
            pair
            for bit, child in children.items()
            for pair in split_bucket(child, prefix + bit)
        ]

    documents = make_corpus_df(spark, rows())
    pairs = split_bucket(
        assign_shards(documents, max_bytes=MAX_SHARD_SIZE)
        .withColumn("bits", row_hash(documents))
        .collect(),
        "",
    )
    assert len(pairs) == len(rows()) and all(
        actual == expected for actual, expected in pairs
    )


def test_corpus_growth_only_splits_shards_regardless_of_directory_page_size(
    spark, no_broadcasts, monkeypatch
):
    before = dict(
        assign_shards(make_corpus_df(spark, rows(200)), max_bytes=MAX_SHARD_SIZE)
        .select("doc_id", "shard_id")
        .collect()
    )
    monkeypatch.setattr(sharding, "PAGE_BITS", 4)
    after = assign_shards(
        make_corpus_df(spark, rows()).repartition(5), max_bytes=MAX_SHARD_SIZE
    ).collect()
    assert_valid_shards(after)
    assert all(
        bin(row.shard_id).startswith(bin(before[row.doc_id]))
        for row in after
        if row.doc_id in before
    )


def test_duplicate_rows_are_split_across_shards_as_needed(spark):
    input_rows = [(7, "x" * 100)] * 300 + [(8, "other")]
    sharded_rows = assign_shards(
        make_corpus_df(spark, input_rows).withColumnRenamed("size", "shard_id"),
        max_bytes=MAX_SHARD_SIZE,
    ).collect()
    assert_valid_shards(sharded_rows)
    assert sort_rows((row.doc_id, row.text) for row in sharded_rows) == sort_rows(
        input_rows
    )


def test_empty_table_has_no_shards(spark, tmp_path):
    assert (
        write_shards(make_corpus_df(spark, []), str(tmp_path / "shards")).count() == 0
    )
