"""End-to-end tests of the pipeline stages on sample documents with injected test cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import collect_sorted, table


def test_each_stage_processes_previous_stage_output(spark, samples, tmp_path):
    folder = samples / "sf0.001"
    documents, benchmark = (
        pq.read_table(folder / f"{name}.parquet") for name in ("documents", "benchmark")
    )
    longest_text = max(documents["text"].to_pylist(), key=len)
    # Synthetic documents, keyed by the stage that must remove them.
    cases_by_stage = {
        "language_id": {
            1_000: None,
            1_001: "12345 !!!",
            1_002: "これは日本語の文です。" * 20,
        },
        "near_duplicates": {1_003: longest_text, 1_004: longest_text + " more"},
        "decontamination": {1_005: max(benchmark["text"].to_pylist(), key=len)},
    }
    injected = [
        {"doc_id": doc_id, "text": text}
        for cases in cases_by_stage.values()
        for doc_id, text in cases.items()
    ]
    pq.write_table(
        pa.concat_tables([documents, pa.Table.from_pylist(injected, documents.schema)]),
        tmp_path / "in",
    )

    docs, ids = spark.read.parquet(str(tmp_path / "in")), {}
    input_ids = [row.doc_id for row in docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(folder)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids[name] = [row.doc_id for row in docs.collect()]
        assert docs.columns == documents.column_names or name == "sharding"
        if name in cases_by_stage:
            assert {
                doc_id for doc_id in set(input_ids) - set(ids[name]) if doc_id >= 1_000
            } == set(cases_by_stage[name])
            assert len(ids[name]) > 0.8 * len(input_ids)
        input_ids = ids[name]
    assert set(ids["mixing"]) < set(ids["decontamination"]) and len(
        set(ids["mixing"])
    ) < len(ids["mixing"])
    assert (
        sorted(ids["sharding"]) == sorted(ids["mixing"])
        and docs.filter("shard_id IS NULL").isEmpty()
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, None]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("decontamination", [1, 2, 3, 3, 4]),
        ("mixing", [3, 3, 4, None]),
        ("sharding", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, samples, name, kept):
    long_text = " ".join(f"word{number}" for number in range(100_000))
    texts = [
        (1, None),
        (2, ""),
        (3, "said twice"),
        (3, "said twice"),
        (4, long_text),
        (None, "no id"),
    ]
    docs = table(
        spark,
        "doc_id long, text string, lang string, source string",
        [(*row, None, None) for row in texts],
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(samples / "sf0.001"))
    assert result.columns[: len(docs.columns)] == docs.columns
    assert collect_sorted(result, "doc_id", "text", "row") == [
        (doc_id, dict(texts)[doc_id], "extra") for doc_id in kept
    ]


def test_empty_corpus_returns_no_rows(spark, samples, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(samples / "sf0.001" / f"{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
