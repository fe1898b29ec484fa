"""Queries that run each operator with production parameters on the full input tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm.byte_dedup import remove_repeated_bytes
from aerolag.llm.corpus import text_or_empty
from aerolag.llm.decontamination import find_contamination
from aerolag.llm.line_dedup import remove_repeated_lines
from aerolag.llm.mixing import plan_mix
from aerolag.llm.near_dedup import cluster_near_duplicates
from aerolag.llm.neighbours import find_nearest_neighbours
from aerolag.llm.sharding import assign_shards
from aerolag.llm.toxicity import ToxicityModel, is_holdout
from aerolag.llm.word_dedup import remove_repeated_words
from aerolag.sources.inputs import read_input


def _removed_length() -> Column:
    return F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents. Return per-document counts and a hash of the retained text."""
    return remove_repeated_bytes(
        read_input(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        _removed_length().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents. Return per-document counts and a hash of the retained text."""
    return remove_repeated_words(
        read_input(spark, data_dir, "documents"), window_words=13
    ).select(
        "doc_id",
        "n_words",
        _removed_length().alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with later occurrences of non-blank lines removed, whether they repeat alone or in runs."""
    return remove_repeated_lines(read_input(spark, data_dir, "documents"), min_lines=1)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sequences have an edit similarity of at least 0.8."""
    return cluster_near_duplicates(read_input(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_input(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        docs, read_input(spark, data_dir, "labels").filter(~is_holdout())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs, ["doc_id"]).select(
        "doc_id", is_holdout().alias("held_out"), "score", predicted
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors = read_input(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    ).neighbours


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word contribution to a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    return plan_mix(read_input(spark, data_dir, "documents"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes. Return each document's shard, position (``slot``) and checksum."""
    docs = read_input(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(text_or_empty().cast("binary"))
    )
    return assign_shards(docs, shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )
