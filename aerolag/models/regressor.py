"""A ridge regression that predicts the arrival delay in minutes before the departure delay is known."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.flights import DAY_FIELDS
from aerolag.functions.values import all_finite, all_not_null
from aerolag.models.categories import CategoryIndexes
from aerolag.models.inputs import derived_request_columns
from aerolag.session import materialize
from aerolag.sources import files

REGRESSION_INPUT_COLUMNS = ("distance", *DAY_FIELDS, "origin", "dest", "flight_num")

_OPTIONAL_INPUTS = ("flight_num",)
# The L2 penalty acts like this many zero-effect pseudo-observations, shrinking rare categories toward the mean.
_PRIOR_ROWS = 30


def filter_regression_rows(
    features_df: DataFrame, input_cols: Sequence[str] = REGRESSION_INPUT_COLUMNS
) -> DataFrame:
    """Return training rows with a finite label, finite numeric features and non-null required categorical features."""
    categorical_cols = _get_categorical_columns(features_df, input_cols)
    numeric_cols = [name for name in input_cols if name not in categorical_cols]
    required_cols = [name for name in categorical_cols if name not in _OPTIONAL_INPUTS]
    return features_df.filter(
        all_finite("arr_delay", *numeric_cols) & all_not_null(*required_cols)
    )


@dataclass(frozen=True)
class DelayRegressor:
    """Ridge model with one-hot encoded string inputs. Null is its own category, and unseen values have no effect."""

    inputs: Sequence[str]
    indexes: CategoryIndexes
    regression: LinearRegressionModel

    @classmethod
    def fit(
        cls, df: DataFrame, input_cols: Sequence[str] = REGRESSION_INPUT_COLUMNS
    ) -> Self:
        row_count, label_stddev = df.agg(
            F.count("*"), F.stddev_pop("arr_delay")
        ).first()
        if not row_count:
            raise ValueError("There are no usable training rows")
        estimator = LinearRegression(
            labelCol="arr_delay",
            predictionCol="predicted_delay",
            # MLlib measures the penalty per row and in standard deviations of the label.
            regParam=_PRIOR_ROWS * label_stddev / row_count,
            standardization=False,
            solver="l-bfgs",
            tol=1e-4,
        )
        category_exprs = _category_value_exprs(df, input_cols)
        indexes = CategoryIndexes.fit(
            df.withColumns(category_exprs), list(category_exprs)
        )
        # Materialize because MLlib scans its input three times and encoding dominates the cost of each pass.
        vectors_df = materialize(
            _encode_features(df, input_cols, indexes).select("arr_delay", "features")
        )
        return cls(tuple(input_cols), indexes, estimator.fit(vectors_df))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_delay`` to rows that have the model's input columns."""
        encoded_df = _encode_features(df, self.inputs, self.indexes)
        return self.regression.transform(encoded_df).select(
            *df.columns, "predicted_delay"
        )

    def predict_requests(self, requests_df: DataFrame) -> DataFrame:
        """Predict delays for enriched requests, deriving date features from ``flight_date``."""
        return self.predict(requests_df.withColumns(derived_request_columns()))

    def save(self, path: str) -> None:
        self.indexes.save(f"{path}/categories")
        self.regression.write().overwrite().save(f"{path}/regression")
        files.write_text(
            SparkSession.active(),
            f"{path}/model.json",
            json.dumps({"inputs": self.inputs}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved_manifest = json.loads(files.read_text(spark, f"{path}/model.json"))
        indexes = CategoryIndexes.load(spark, f"{path}/categories")
        return cls(
            tuple(saved_manifest["inputs"]),
            indexes,
            LinearRegressionModel.load(f"{path}/regression"),
        )


def _get_categorical_columns(df: DataFrame, input_cols: Sequence[str]) -> list[str]:
    return [name for name, dtype in df.select(*input_cols).dtypes if dtype == "string"]


def _category_value_exprs(
    df: DataFrame, input_cols: Sequence[str]
) -> dict[str, Column]:
    # Category indexes skip nulls. Wrapping values in a JSON array makes null a category no string can collide with.
    return {
        f"_{name}": F.to_json(F.array(name))
        for name in _get_categorical_columns(df, input_cols)
    }


def _encode_features(
    df: DataFrame, input_cols: Sequence[str], indexes: CategoryIndexes
) -> DataFrame:
    encoded_df = indexes.apply(df.withColumns(_category_value_exprs(df, input_cols)))
    for name, vocabulary in indexes.vocabularies.items():
        # Cardinality metadata lets the encoder skip a scan. It drops the last index, reserved for unseen values.
        metadata = {
            "ml_attr": {"type": "nominal", "num_vals": vocabulary.categories + 1}
        }
        encoded_df = encoded_df.withMetadata(f"{name}_index", metadata)
        encoded_df = (
            OneHotEncoder(inputCol=f"{name}_index", outputCol=f"{name}_slots")
            .fit(encoded_df)
            .transform(encoded_df)
        )
    feature_cols = [
        f"_{name}_slots" if f"_{name}" in indexes.vocabularies else name
        for name in input_cols
    ]
    return (
        VectorAssembler(inputCols=feature_cols, outputCol="features")
        .transform(encoded_df)
        .withMetadata("features", {})
    )
