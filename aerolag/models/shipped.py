"""Import and export models as individually saved pipeline stages."""

import json
import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import Bucketizer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.functions.flights import CATEGORY_COLUMNS, CLASS_BOUNDARIES
from aerolag.models.classifier import FEATURES_COLUMN, LABEL_COLUMN, DelayClassifier
from aerolag.models.inputs import INPUTS, derived_request_columns
from aerolag.models.stage_tables import NODES_TABLE, STAGES_TABLE, TabularModel
from aerolag.models.store import Published
from aerolag.sources import files
from aerolag.sources.inputs import input_path

# An MLlib indexer stores its labels in one array, which must fit in memory during export and in every scoring task.
MAX_LABEL_BYTES = 512 * 1024**2


@dataclass(frozen=True)
class ShippedModel:
    """A pipeline of string indexers, a vector assembler and a random forest, with JSON field names as inputs."""

    stages: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, folder: str, strict: bool = False) -> Self:
        """Load stages by the class name in their metadata, regardless of directory name.

        Stages not needed for scoring, such as the label bucketizer, are ignored. In strict mode, an unseen
        category fails the scoring job.
        """
        paths_by_class: dict[str, list[str]] = {}
        for metadata_path in files.matching(spark, f"{folder}/*/metadata/part-*"):
            class_name = json.loads(files.read_text(spark, metadata_path))[
                "class"
            ].rpartition(".")[2]
            paths_by_class.setdefault(class_name, []).append(
                metadata_path.rpartition("/metadata/")[0]
            )

        indexer_paths = paths_by_class.get(StringIndexerModel.__name__, [])
        stages = [
            StringIndexerModel.load(path).setHandleInvalid(
                "error" if strict else "keep"
            )
            for path in indexer_paths
        ]
        for stage_cls in (VectorAssembler, RandomForestClassificationModel):
            paths = paths_by_class.get(stage_cls.__name__, [])
            if len(paths) != 1:
                raise ValueError(
                    f"Expected one {stage_cls.__name__} under {folder}, found {len(paths)}"
                )
            stages.append(stage_cls.load(paths[0]))
        return cls(PipelineModel(stages))

    def score_requests(self, requests_df: DataFrame) -> DataFrame:
        """Add ``route`` and ``prediction`` to complete requests."""
        inputs_df = (
            requests_df.withColumn(
                "_request", F.struct(*requests_df.drop("route").columns)
            )
            .withColumns(derived_request_columns())
            .select(
                "_request", *layouts.RESPONSE_MESSAGE.only(*INPUTS).under_json_names()
            )
        )
        prediction = F.col(self.stages.stages[-1].getPredictionCol()).alias(
            "prediction"
        )
        return self.stages.transform(inputs_df).select(
            "_request.*", F.col("Route").alias("route"), prediction
        )


Scorer = DelayClassifier | ShippedModel | TabularModel


def load_exported_model(
    spark: SparkSession, path: str, strict: bool = False
) -> Published:
    """Load a model from MLlib stage directories or stage tables, using the latest version of a deployment.

    Stages outside a versioned deployment are assigned version 0.
    """
    deployment = files.FolderSeries(spark, path)
    version = max(deployment.numbers(), default=0)
    model_dir = deployment.path(version) if version else path
    model_cls = (
        TabularModel
        if files.exists(spark, input_path(model_dir, STAGES_TABLE))
        else ShippedModel
    )
    return Published(model_cls.load(spark, model_dir, strict), version, model_dir)


def copy_stages(spark: SparkSession, source: str, target: str) -> None:
    """Copy model stages from ``source`` to ``target``, ignoring unrelated files."""
    tables = files.matching(
        spark, input_path(source, f"{{{STAGES_TABLE},{NODES_TABLE}}}")
    )
    for stage in tables or [
        path.removesuffix("/metadata")
        for path in files.matching(spark, f"{source}/*/metadata")
    ]:
        files.copy_into(spark, stage, target)


def export_model(
    model: DelayClassifier, folder: str, max_label_bytes: int = MAX_LABEL_BYTES
) -> None:
    """Export a classifier to a new directory as stages that any Spark application can load without this library."""
    json_names = {
        field.column: field.name
        for field in (*layouts.FEATURES.fields, *layouts.RESPONSE_MESSAGE.fields)
    }
    feature_cols = {
        col: f"{json_names[col]}_index" if col in CATEGORY_COLUMNS else json_names[col]
        for col in INPUTS
    }
    splits = [-math.inf, *CLASS_BOUNDARIES, math.inf]
    stages = {
        "bucketizer": Bucketizer(
            splits=splits, inputCol=json_names["arr_delay"], outputCol=LABEL_COLUMN
        ),
        "assembler": VectorAssembler(
            inputCols=list(feature_cols.values()), outputCol=FEATURES_COLUMN
        ),
        "forest": model.forest,
    }
    for col in CATEGORY_COLUMNS:
        labels = model.indexes.labels(col, max_label_bytes)
        stages[f"{col}_indexer"] = StringIndexerModel.from_labels(
            labels, json_names[col], feature_cols[col], "keep"
        )
    for name, stage in stages.items():
        stage.save(f"{folder}/{name}")
