"""Random forest classifier for flight arrival-delay classes."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.flights import CATEGORY_COLUMNS, CLASS_BOUNDARIES
from aerolag.models.categories import CategoryIndexes
from aerolag.models.inputs import (
    INPUTS,
    feature_array,
    derived_request_columns,
    slot_column,
    with_delay_class,
)
from aerolag.session import materialize
from aerolag.sources import files
from aerolag.sources.inputs import file_row_index

FEATURES_COLUMN = "features"
LABEL_COLUMN = "delay_class"
PREDICTION_COLUMN = "prediction"

_MIN_BINS = 32
_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 500_000
_COPIES_PER_CHUNK = 20_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``maxBins`` is derived from the highest categorical cardinality at fit time."""

    num_trees: int = 20
    max_depth: int = 5
    max_memory_mb: int = 1024
    seed: int = 1


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data, materialized for reuse across fits."""

    vectors: DataFrame
    indexes: CategoryIndexes
    row_count: int

    @classmethod
    def encode(cls, df: DataFrame) -> Self:
        """Fit category indexes on valid training rows, then encode and materialize them for MLlib's repeated passes."""
        indexes = CategoryIndexes.fit(df, CATEGORY_COLUMNS)
        row_count = indexes.vocabularies["route"].rows
        if not row_count:
            raise ValueError("There are no usable training rows")
        # Bootstrap sampling depends on partitioning and row order, so both use a key independent of cluster config.
        # Salting with the file row index spreads heavily duplicated rows across partitions.
        keyed_df = df.withColumn(
            "_key",
            F.xxhash64(*df.columns, F.floor(file_row_index(df) / _COPIES_PER_CHUNK)),
        )
        encoded_df = with_delay_class(indexes.apply(keyed_df)).select(
            "_key", LABEL_COLUMN, *map(slot_column, INPUTS)
        )
        num_partitions = max(
            _MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION)
        )
        partitioned_df = encoded_df.repartition(
            num_partitions, "_key"
        ).sortWithinPartitions("_key")
        vectors_df = partitioned_df.select(
            LABEL_COLUMN, array_to_vector(feature_array()).alias(FEATURES_COLUMN)
        )
        return cls(materialize(vectors_df), indexes, row_count)


@dataclass(frozen=True)
class DelayClassifier:
    """A fitted random forest and the category indexes used to train it."""

    indexes: CategoryIndexes
    forest: RandomForestClassificationModel

    @classmethod
    def fit(
        cls, training_set: TrainingSet, settings: ForestSettings = ForestSettings()
    ) -> Self:
        """Fit a random forest using Gini impurity and bootstrap sampling.

        Categorical splits require one bin per category, regardless of cardinality.
        The index reserved for unseen values needs no bin: it follows the larger category set at every split.
        """
        cardinalities = {
            name: vocabulary.categories
            for name, vocabulary in training_set.indexes.vocabularies.items()
        }
        vectors_df = training_set.vectors.withMetadata(
            FEATURES_COLUMN, _vector_metadata(cardinalities)
        ).withMetadata(
            LABEL_COLUMN,
            {"ml_attr": {"type": "nominal", "num_vals": len(CLASS_BOUNDARIES) + 1}},
        )
        estimator = RandomForestClassifier(
            featuresCol=FEATURES_COLUMN,
            labelCol=LABEL_COLUMN,
            predictionCol=PREDICTION_COLUMN,
            numTrees=settings.num_trees,
            maxDepth=settings.max_depth,
            maxBins=max([_MIN_BINS, *cardinalities.values()]),
            maxMemoryInMB=settings.max_memory_mb,
            impurity="gini",
            bootstrap=True,
            seed=settings.seed,
        )
        return cls(training_set.indexes, estimator.fit(vectors_df))

    def score(self, df: DataFrame, probabilities: bool = False) -> DataFrame:
        """Add ``prediction`` and, optionally, class ``probabilities`` to rows with all nine input features.

        The output has no intermediate index, feature vector or raw prediction columns.
        """
        encoded_df = self.indexes.apply(df).withColumn(
            FEATURES_COLUMN, array_to_vector(feature_array())
        )
        scored_df = self.score_vectors(encoded_df, probabilities)
        return scored_df.drop(FEATURES_COLUMN, *map(slot_column, CATEGORY_COLUMNS))

    def score_vectors(
        self, vectors_df: DataFrame, probabilities: bool = False
    ) -> DataFrame:
        """Score rows that are already encoded, such as those of the model's :class:`TrainingSet`."""
        # MLlib does not compute an output whose column name is empty.
        prob_col = "probabilities" if probabilities else ""
        scored_df = self.forest.transform(
            vectors_df,
            {self.forest.rawPredictionCol: "", self.forest.probabilityCol: prob_col},
        )
        return (
            scored_df.withColumn(prob_col, vector_to_array(F.col(prob_col)))
            if probabilities
            else scored_df
        )

    def score_requests(
        self, requests_df: DataFrame, probabilities: bool = False
    ) -> DataFrame:
        """Score complete requests using their ``flight_date``, adding ``route`` and preserving other columns."""
        request_struct = F.struct(*requests_df.drop("route").columns)
        inputs_df = requests_df.withColumn("_request", request_struct).withColumns(
            derived_request_columns()
        )
        scored_df = self.score(inputs_df.select("_request", *INPUTS), probabilities)
        return scored_df.select(
            "_request.*", "route", *scored_df.drop("_request", *INPUTS).columns
        )

    def importances(self) -> dict[str, float]:
        """Return impurity-based feature importances in feature vector order."""
        return dict(zip(INPUTS, self.forest.featureImportances.toArray().tolist()))

    def save(self, path: str) -> None:
        self.indexes.save(f"{path}/categories")
        self.forest.write().overwrite().save(f"{path}/forest")
        files.write_text(
            self.indexes.table.sparkSession,
            f"{path}/model.json",
            json.dumps(_manifest(), indent=2),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model, raising ``ValueError`` if its class boundaries or input features are incompatible."""
        saved_manifest = json.loads(files.read_text(spark, f"{path}/model.json"))
        if saved_manifest != _manifest():
            raise ValueError(
                f"The model at {path} has {saved_manifest}, but scoring expects {_manifest()}"
            )
        indexes = CategoryIndexes.load(spark, f"{path}/categories")
        return cls(indexes, RandomForestClassificationModel.load(f"{path}/forest"))


def _manifest() -> dict[str, Sequence]:
    return {"class_edges": list(CLASS_BOUNDARIES), "inputs": list(INPUTS)}


def _vector_metadata(cardinalities: Mapping[str, int]) -> dict:
    """Build MLlib vector metadata identifying the categorical features and their cardinalities."""
    slots = [{"idx": index, "name": name} for index, name in enumerate(INPUTS)]
    attributes = {
        "numeric": [slot for slot in slots if slot["name"] not in cardinalities],
        "nominal": [
            {**slot, "num_vals": cardinalities[slot["name"]]}
            for slot in slots
            if slot["name"] in cardinalities
        ],
    }
    non_empty_attrs = {
        attr_type: attrs for attr_type, attrs in attributes.items() if attrs
    }
    return {"ml_attr": {"attrs": non_empty_attrs, "num_attrs": len(INPUTS)}}
