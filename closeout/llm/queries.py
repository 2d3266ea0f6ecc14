"""Corpus operators configured with their production parameters, each a function of ``(spark, folder)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from closeout.functions.sql_text import text
from closeout.llm.collocations import mine_collocations
from closeout.llm.decontamination import find_contamination
from closeout.llm.jaccard_join import find_jaccard_components
from closeout.llm.language_id import fit_language_models, identify_languages
from closeout.llm.line_dedup import dedup_lines
from closeout.llm.mixing import cyclic_weights, plan_mix
from closeout.llm.pii.candidates import KINDS
from closeout.llm.pii.examples import generate_synthetic_examples
from closeout.llm.pii.model import fit_detector
from closeout.llm.pii.redaction import redact
from closeout.llm.quality.classifier import THRESHOLD, fit_quality_model, score_quality
from closeout.llm.sharding import write_shards
from closeout.llm.token_counts import count_tokens, title_and_body
from closeout.llm.vector_search import exact_top_k
from closeout.llm.vectors import quantize
from closeout.llm.vocabulary import Vocabulary
from closeout.operators.joins import estimated_bytes
from closeout.sources.scratch import create_temp_folder
from closeout.sources.tables import Tables

SOURCE_WEIGHTS = (5, 2, 1)
# A Parquet file of this size is usually one row group, which only one task can read.
SMALL_FILE_BYTES = 128 * 2**20


def read(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a table from a corpus folder."""
    return Tables(spark, folder).read_as_stored(name)


def read_repartitioned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents, repartitioning if they come from a few small files. For work far costlier than a shuffle."""
    documents = read(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = (
        estimated_bytes(documents) < parallelism * SMALL_FILE_BYTES
        and len(documents.inputFiles()) < parallelism
    )
    return documents.repartition(parallelism) if needs_repartition else documents


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how many words to sample per document for a corpus-sized mix, using each text at most three times."""
    documents = read(spark, folder)
    return plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS)).drop(
        "content"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are within edit distance 2 of an earlier line."""
    return dedup_lines(read(spark, folder).select("doc_id", "text"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language. A quarter is ``held_out`` from training to measure accuracy."""
    documents = read_repartitioned_documents(spark, folder).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    models = fit_language_models(documents.filter("NOT held_out"))
    return identify_languages(
        documents.select("doc_id", "held_out", "text"), models
    ).drop("text")


def similarity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components, linking documents whose four-word shingles have Jaccard similarity >= 0.85."""
    return find_jaccard_components(
        read(spark, folder), shingle_words=4, threshold=0.85, count_links=False
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 13-gram overlap with the benchmark and a digest of the matched item IDs."""
    return find_contamination(
        read(spark, folder), read(spark, folder, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as shards and read back each document's shard assignment."""
    sharded_df = write_shards(
        read(spark, folder), f"{create_temp_folder(spark, 'corpus')}/shards"
    )
    return sharded_df.select(
        "doc_id", "n_bytes", "shard_id", "shard_depth", "shard_bytes"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th vector, quantized to steps of 1/256."""
    vectors = read(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("embedding")
    )
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5, skip_own_id=True)


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``certain``."""
    documents = read_repartitioned_documents(spark, folder).select("doc_id", "text")
    redacted_df = redact(
        documents, fit_detector(generate_synthetic_examples(documents))
    )

    def format_spans(spans: str) -> str:
        kind_index = f"array_position(array({', '.join(map(text, KINDS))}), s.kind)"
        sorted_spans = f"sort_array(transform({spans}, s -> struct({kind_index}, s.start, s.end, s.kind)))"
        return f"array_join(transform({sorted_spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return redacted_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.certain AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS[:4]
        ),
        f"sha2({format_spans('filter(spans, s -> s.certain)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "bigint(size(spans)) AS n_spans",
        "bigint(coalesce(length(redacted), 0)) AS redacted_chars",
    )


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count title and body tokens per document. A token spanning both counts toward the one it overlaps most."""
    return count_tokens(
        read_repartitioned_documents(spark, folder),
        title_and_body(col("text")),
        Vocabulary(),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's 2,000 most cohesive two- to five-word phrases that occur at least 100 times."""
    return mine_collocations(
        read_repartitioned_documents(spark, folder),
        max_words=5,
        min_count=100,
        absorption=1.0,
        top=2000,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. A fifth is ``held_out`` from training to measure accuracy."""
    is_held_out = expr("crc32(string(doc_id)) % 5 <=> 0")
    model = fit_quality_model(
        read(spark, folder), read(spark, folder, "labels").filter(~is_held_out)
    )
    scored_df = score_quality(
        read_repartitioned_documents(spark, folder).select("doc_id", "text"), model
    )
    predicted = expr(f"int(score >= {THRESHOLD}D) AS predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
