"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix sources and shard.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the other tables.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aerolag.llm.decontamination import decontaminate
from aerolag.llm.mixing import mix_sources
from aerolag.llm.near_dedup import drop_near_duplicates
from aerolag.llm.scratch import materialize
from aerolag.llm.sharding import assign_shards, write_shards
from aerolag.llm.toxicity import ToxicityModel, drop_toxic, is_holdout
from aerolag.session import build_session
from aerolag.sources.inputs import read_input


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the ``labels`` table and drop documents with a toxicity probability above 0.5."""
    return drop_toxic(
        docs,
        ToxicityModel.fit(
            docs, read_input(spark, sf_dir, "labels").filter(~is_holdout())
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontaminate(docs, read_input(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source contributes its target share of the word count."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to one of 16 shards, balanced by byte size, and to a position within that shard."""
    return assign_shards(docs, shards=16)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="a new folder, which gets a subfolder for each shard"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    write_shards(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
