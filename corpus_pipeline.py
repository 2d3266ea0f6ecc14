"""Pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the ``documents`` and
``benchmark`` tables. Its output is written as Parquet and read back for the next stage, so executor loss
recomputes at most part of one stage. All stages except the last preserve their input columns.

Every stage handles whole texts of any length, passes extra columns through regardless of their names,
and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from closeout.llm.decontamination import drop_contaminated
from closeout.llm.jaccard_join import drop_near_duplicates
from closeout.llm.language_id import drop_unidentified, fit_language_models
from closeout.llm.mixing import cyclic_weights, mix_sources
from closeout.llm.queries import SOURCE_WEIGHTS, read
from closeout.llm.sharding import arrange_shards
from closeout.sources.scratch import scratch_scope, create_temp_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labelled documents, then drop texts that match none or contain no letters.

    Null and empty texts are dropped. Duplicates are kept or dropped together; rows with no ``lang`` are classified too.
    """
    return drop_unidentified(docs, fit_language_models(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Null and empty texts are all kept, and rows without an id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words.

    Duplicates are kept or dropped together. Null and empty texts are kept, and rows without an id are dropped.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the original total word count.

    Null counts as its own source. Null and empty texts are dropped, and duplicate rows are each sampled.
    """
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row to a shard and co-locate the rows of each shard.

    Null and empty texts have zero weight, and duplicates are kept. Output columns overwrite inputs of the same name.
    """
    return arrange_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``, deleting scratch tables after each."""
    docs = read(spark, sf_dir)
    output_dir = create_temp_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark):
            output_df = stage(spark, docs, sf_dir)
            output_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(output_df.schema).parquet(f"{output_dir}/{name}")
    return docs
