"""Classifier evaluation. Scored rows contain the true ``delay_class`` and the model's ``prediction``."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from aerolag import layouts
from aerolag.functions.flights import CLASSES, ROUTE_KEY
from aerolag.functions.times import iso_date
from aerolag.functions.values import all_finite, deterministic_uniform
from aerolag.models.classifier import DelayClassifier, ForestSettings, TrainingSet
from aerolag.models.inputs import with_delay_class
from aerolag.operators.messages import get_latest_responses
from aerolag.operators.ranking import top_rows
from aerolag.operators.requests import filter_scorable

_REQUEST_COLUMNS = ("carrier", *ROUTE_KEY, "flight_date", "dep_delay", "distance")


def _is_correct() -> Column:
    return F.col("prediction") == F.col("delay_class")


def _accuracy_columns() -> list[Column]:
    """Return aggregates for the majority-class baseline and model accuracy. Both are null for empty input."""
    majority_count = F.greatest(
        *(F.count_if(F.col("delay_class") == label) for label in CLASSES)
    )
    return [
        F.try_divide(majority_count, F.count("*")).alias("majority_share"),
        F.try_divide(F.count_if(_is_correct()), F.count("*")).alias("accuracy"),
    ]


class Confusion(NamedTuple):
    """Confusion matrix of row counts by (actual, predicted) class. All metrics derive from its 16 or fewer cells."""

    counts: dict[tuple[float, float], int]

    @classmethod
    def of(cls, scored_df: DataFrame) -> "Confusion":
        cells = scored_df.groupBy("delay_class", "prediction").count().collect()
        return cls(
            {(actual, predicted): count for actual, predicted, count in sorted(cells)}
        )

    @property
    def rows(self) -> int:
        return sum(self.counts.values())

    @property
    def correct_rows(self) -> int:
        return sum(map(self.correct, CLASSES))

    @property
    def majority_rows(self) -> int:
        return max(map(self.actual, CLASSES))

    @property
    def accuracy(self) -> float | None:
        return self.correct_rows / self.rows if self.rows else None

    @property
    def majority_share(self) -> float | None:
        return self.majority_rows / self.rows if self.rows else None

    def actual(self, label: float) -> int:
        return sum(
            count for (actual, _), count in self.counts.items() if actual == label
        )

    def predicted(self, label: float) -> int:
        return sum(
            count for (_, predicted), count in self.counts.items() if predicted == label
        )

    def correct(self, label: float) -> int:
        return self.counts.get((label, label), 0)


class FoldResult(NamedTuple):
    max_depth: int
    fold: int
    training_rows: int
    test_rows: int
    accuracy: float | None


def score_labelled_rows(model: DelayClassifier, df: DataFrame) -> DataFrame:
    """Add the true and predicted class to valid training rows."""
    return model.score(with_delay_class(df))


def cross_validate(
    df: DataFrame, param_grid: Sequence[ForestSettings], num_folds: int = 3
) -> list[FoldResult]:
    """Cross-validate each candidate on valid rows, fitting the model and indexes on the training folds only.

    Folds are grouped by day to avoid leakage, since same-day flights share weather. Folds run in parallel.
    """
    fold_expr = F.pmod("day_of_year", F.lit(num_folds))

    def evaluate_fold(fold: int) -> list[FoldResult]:
        training_set = TrainingSet.encode(df.filter(fold_expr != fold))
        results = []
        for settings in param_grid:
            model = DelayClassifier.fit(training_set, settings)
            metrics = Confusion.of(
                score_labelled_rows(model, df.filter(fold_expr == fold))
            )
            results.append(
                FoldResult(
                    settings.max_depth,
                    fold,
                    training_set.row_count,
                    metrics.rows,
                    metrics.accuracy,
                )
            )
        return results

    with ThreadPoolExecutor(num_folds) as pool:
        futures = [
            pool.submit(inheritable_thread_target(df.sparkSession)(evaluate_fold), fold)
            for fold in range(num_folds)
        ]
        return [result for future in futures for result in future.result()]


def select_best_depth(results: Sequence[FoldResult]) -> int:
    """Return the depth with the highest mean accuracy, preferring the smaller depth on ties."""
    non_empty_results = [result for result in results if result.test_rows]
    depths = sorted({result.max_depth for result in non_empty_results})
    return max(
        depths,
        key=lambda depth: fmean(
            r.accuracy for r in non_empty_results if r.max_depth == depth
        ),
    )


def filter_completed_legs(flights_df: DataFrame) -> DataFrame:
    """Return flights with a finite ``arr_delay`` and all fields required for scoring."""
    completed_df = flights_df.filter(all_finite("arr_delay")).select(
        *_REQUEST_COLUMNS, "arr_delay"
    )
    return filter_scorable(
        completed_df.withColumn("flight_date", iso_date(F.col("flight_date")))
    )


def monthly_backtest(model: DelayClassifier, flights_df: DataFrame) -> DataFrame:
    """Compute monthly model accuracy on completed flight legs."""
    return (
        with_delay_class(model.score_requests(filter_completed_legs(flights_df)))
        .groupBy(F.trunc("flight_date", "month").alias("month_start"))
        .agg(F.count("*").alias("flight_count"), *_accuracy_columns())
    )


def rescore_responses(model: DelayClassifier, responses_df: DataFrame) -> DataFrame:
    """Compare the latest served prediction for each complete request with the prediction from ``model``."""
    served_df = get_latest_responses(
        responses_df, layouts.RESPONSE_MESSAGE.only(*_REQUEST_COLUMNS, "prediction")
    )
    rescored_df = model.score_requests(
        filter_scorable(served_df.withColumnRenamed("prediction", "served_prediction"))
    )
    return rescored_df.select(
        "uuid",
        "dep_delay",
        "served_prediction",
        F.col("prediction").alias("new_prediction"),
        (~F.col("prediction").eqNullSafe(F.col("served_prediction"))).alias("changed"),
    )


def preview_predictions(
    model: DelayClassifier,
    df: DataFrame,
    fraction: float = 0.001,
    seed: int = 18,
    limit: int = 6,
) -> DataFrame:
    """Score the earliest departures in a seeded sample, expanding the sample to ``limit`` rows if needed.

    Rows are selected before scoring, so inference only runs on the previewed rows.
    """
    random_df = df.withColumn("draw", deterministic_uniform(seed, "feature_id"))
    smallest_draws = [
        row.draw for row in random_df.select("draw").orderBy("draw").take(limit)
    ]
    sample_df = random_df.filter(F.col("draw") <= max([fraction, *smallest_draws]))
    return score_labelled_rows(
        model, top_rows(sample_df, ["crs_dep_time", "feature_id"], limit)
    ).select(
        F.col("position").alias("preview_position"),
        "feature_id",
        "crs_dep_time",
        "dep_delay",
        "arr_delay",
        "delay_class",
        "prediction",
    )
