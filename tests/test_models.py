import datetime as dt
import json
import random
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.models.categories import CategoryIndexes
from aerolag.models.classifier import DelayClassifier, ForestSettings, TrainingSet
from aerolag.models.evaluation import (
    Confusion,
    FoldResult,
    select_best_depth,
    preview_predictions,
    score_labelled_rows,
)
from aerolag.models.inputs import filter_valid_training_rows
from aerolag.models.regressor import DelayRegressor, filter_regression_rows
from aerolag.models.shipped import ShippedModel, export_model
from aerolag.models.store import get_classifier_store, get_regressor_store
from aerolag.operators.requests import filter_scorable
from aerolag.sources.inputs import read_input
from tests.support import (
    make_queued_requests,
    collect_sorted_rows,
    table,
    collect_column,
)


def training_rows(spark, rows):
    numeric_defaults = {
        "distance": 500.0,
        "day_of_month": 1,
        "day_of_week": 1,
        "day_of_year": 1,
        "dep_delay": 0.0,
    }
    categorical_defaults = {"carrier": "Q7", "origin": "QAV", "dest": "ZEK"}
    return table(
        spark,
        layouts.FEATURES.schema,
        [{**numeric_defaults, **categorical_defaults, **row} for row in rows],
    )


def describe_trees(model):
    return model.forest.toDebugString.partition("\n")[2]


def test_category_indexes_match_string_indexer(spark):
    rng = random.Random(2)
    df = table(
        spark,
        "code string",
        [(rng.choice([None, "", *"aaabbcdé～\U0001f6eb"]),) for _ in range(40)],
    )
    labels = StringIndexer(inputCol="code", outputCol="index").fit(df).labels
    assert (
        collect_column(
            CategoryIndexes.fit(df, ["code"]).table.orderBy("category_index"),
            "category",
        )
        == labels
    )


def test_unseen_category_gets_fallback_index_unless_strict(spark):
    indexes = CategoryIndexes.fit(table(spark, "code string", list("bacc")), ["code"])
    df = table(spark, "code string", list("abcz"))
    assert collect_sorted_rows(indexes.apply(df)) == [
        ("a", 1.0),
        ("b", 2.0),
        ("c", 0.0),
        ("z", 3.0),
    ]
    assert indexes.apply(df.filter("code <> 'z'"), strict=True).collect()
    with pytest.raises(PySparkException, match="Unseen code: z"):
        indexes.apply(df, strict=True).collect()


def test_invalid_rows_are_dropped_or_raise_in_strict_mode(spark):
    df = training_rows(
        spark,
        [
            {"arr_delay": 1.0},
            {"arr_delay": float("nan")},
            {"arr_delay": 1.0, "dest": None},
        ],
    )
    assert (
        filter_valid_training_rows(df).count()
        == filter_valid_training_rows(df.limit(1), strict=True).count()
        == 1
    )
    with pytest.raises(ValueError, match="Unusable"):
        filter_valid_training_rows(df, strict=True)
    with pytest.raises(ValueError, match="no usable"):
        TrainingSet.encode(filter_valid_training_rows(df.filter("dest IS NULL")))


def test_forest_is_independent_of_input_partitioning(spark, data_dir, classifier):
    df = (
        filter_valid_training_rows(read_input(spark, data_dir, "training_features"))
        .repartition(5)
        .sortWithinPartitions("dest")
    )
    assert describe_trees(
        DelayClassifier.fit(TrainingSet.encode(df))
    ) == describe_trees(classifier)


def test_duplicate_rows_are_retained_and_spread_across_partitions(spark, tmp_path):
    duplicates_df = training_rows(spark, [{"arr_delay": 1.0}]).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), 100_001))
    )
    duplicates_df.drop("copy").write.parquet(str(tmp_path / "copies"))
    training_set = TrainingSet.encode(
        filter_valid_training_rows(spark.read.parquet(str(tmp_path / "copies")))
    )
    partition_sizes = collect_column(
        training_set.vectors.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == training_set.row_count == 100_001
    assert len(partition_sizes) > 1


def test_forest_fits_with_unique_route_per_row(spark):
    delays = [float(minutes) for minutes in range(-40, 80, 2)]
    df = filter_valid_training_rows(
        training_rows(
            spark, [{"arr_delay": d, "dep_delay": d, "dest": f"Z{d}"} for d in delays]
        )
    )
    model = DelayClassifier.fit(TrainingSet.encode(df))
    assert model.forest.getMaxBins() == len(delays) and not re.search(
        "feature [5-8] <=", describe_trees(model)
    )
    assert Confusion.of(score_labelled_rows(model, df)).accuracy > 0.9


def test_high_cardinality_routes_use_categorical_splits_and_unseen_routes_are_scored(
    spark,
):
    # Every other destination is always very late, a pattern that frequency-ordered indexes do not capture.
    legs = [
        {"arr_delay": 60.0 if n % 2 else d, "dest": f"Z{n:04d}"}
        for n in range(5_000)
        for d in (-20.0, -5.0, 5.0)
    ]
    df = filter_valid_training_rows(training_rows(spark, legs * 3))
    model = DelayClassifier.fit(TrainingSet.encode(df), ForestSettings(max_depth=2))
    assert model.forest.getMaxBins() == 5_000 and "<=" not in describe_trees(model)
    scored_df = model.score(df, probabilities=True).select(
        "arr_delay", F.col("probabilities")[3].alias("very_late")
    )
    very_late_probs = dict(scored_df.groupBy("arr_delay").avg("very_late").collect())
    assert very_late_probs[60.0] > very_late_probs[5.0] + 0.3
    assert collect_column(
        model.score_requests(make_queued_requests(spark, [{"dest": "unseen"}])),
        "prediction",
    )[0] in range(4)


def test_reloaded_classifier_matches_original_predictions(
    spark, small_dir, trained_workspace, classifier
):
    df = filter_valid_training_rows(read_input(spark, small_dir, "training_features"))
    reloaded = get_classifier_store(trained_workspace).load().model
    assert collect_sorted_rows(
        reloaded.score(df, probabilities=True)
    ) == collect_sorted_rows(classifier.score(df, probabilities=True))
    assert reloaded.score(df).columns == [*df.columns, "prediction"]
    assert (
        reloaded.forest.getNumTrees,
        reloaded.forest.getMaxDepth(),
        reloaded.forest.numFeatures,
    ) == (20, 5, 9)


def test_request_scoring_recomputes_day_fields_from_flight_date(spark, classifier):
    requests_df = make_queued_requests(
        spark,
        [
            {"flight_date": dt.date(2024, 12, 24), "day_of_week": day}
            for day in (None, 1, 99)
        ],
    )
    reference_df = training_rows(
        spark,
        [
            {
                "dep_delay": 5.0,
                "distance": 592.0,
                "day_of_month": 24,
                "day_of_week": 2,
                "day_of_year": 359,
            }
        ],
    ).withColumn("route", F.lit("QAV-ZEK"))
    expected = collect_column(
        classifier.score(reference_df, probabilities=True), "probabilities"
    )
    assert (
        collect_column(
            classifier.score_requests(requests_df, probabilities=True), "probabilities"
        )
        == expected * 3
    )


def test_partially_written_model_never_becomes_current_version(
    trained_workspace, classifier, monkeypatch
):
    def fail_during_save(model, path):
        model.indexes.save(f"{path}/categories")
        raise OSError("stopped")

    store = get_classifier_store(trained_workspace)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DelayClassifier, "save", fail_during_save)
        store.publish(classifier)
    assert store.load().version == 1
    assert store.publish(classifier) == store.load().version == 2
    assert store.load(version=1).version == 1


def test_load_rejects_model_with_incompatible_classes(spark, tmp_path):
    Path(tmp_path, "model.json").write_text(
        json.dumps({"class_edges": [0.0], "inputs": []})
    )
    with pytest.raises(ValueError, match="scoring expects"):
        DelayClassifier.load(spark, str(tmp_path))


def test_confusion_matrix_metrics(spark):
    pairs = [(0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (3.0, 3.0)]
    confusion = Confusion.of(
        table(spark, "delay_class double, prediction double", pairs)
    )
    assert (confusion.rows, confusion.accuracy, confusion.majority_share) == (
        4,
        0.75,
        0.5,
    )
    assert (
        confusion.actual(1.0),
        confusion.predicted(1.0),
        confusion.correct(2.0),
    ) == (2, 3, 0)


def test_select_best_depth_breaks_ties_by_smaller_depth():
    accuracies = {7: [0.5, 0.75], 5: [0.75, 0.5], 3: [0.25, 0.75]}
    results = [
        FoldResult(depth, fold, 8, 4, a)
        for depth, folds in accuracies.items()
        for fold, a in enumerate(folds)
    ]
    assert select_best_depth([*results, FoldResult(3, 2, 8, 0, None)]) == 5


def test_preview_returns_earliest_sampled_departures(spark, small_dir, classifier):
    df = filter_valid_training_rows(read_input(spark, small_dir, "training_features"))
    earliest_ids = collect_column(
        df.orderBy("crs_dep_time", "feature_id").limit(6), "feature_id"
    )
    assert (
        collect_column(
            preview_predictions(classifier, df, fraction=1.0).orderBy(
                "preview_position"
            ),
            "feature_id",
        )
        == earliest_ids
    )
    preview_rows = collect_sorted_rows(preview_predictions(classifier, df))
    assert [row[0] for row in preview_rows] == [1, 2, 3, 4, 5, 6]
    assert (
        collect_sorted_rows(preview_predictions(classifier, df.repartition(3)))
        == preview_rows
    )


def test_regressor_distinguishes_all_flight_numbers_including_null(spark, workspace):
    effects = {None: 60.0, "null": 0.0, "": -30.0, "3868": 60.0, "1121": -30.0}
    df = training_rows(
        spark,
        [
            {"flight_num": flight_num, "arr_delay": delay}
            for flight_num, delay in effects.items()
        ]
        * 3_000,
    )
    input_cols = ["distance", "flight_num"]
    model = DelayRegressor.fit(filter_regression_rows(df, input_cols), input_cols)
    get_regressor_store(workspace).publish(model)
    predictions_df = get_regressor_store(workspace).load().model.predict(df.distinct())
    assert dict(
        collect_sorted_rows(predictions_df, "flight_num", "predicted_delay")
    ) == pytest.approx(effects, abs=1)
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        model.predict(df.distinct())
    )
    assert model.regression.numFeatures == 1 + len(effects)
    unseen_df = model.predict(training_rows(spark, [{"flight_num": "unseen"}]))
    assert collect_column(unseen_df, "predicted_delay") == [pytest.approx(12, abs=1)]


def test_exported_stages_match_pipeline_predictions(spark, tmp_path):
    rows = [
        (float(minutes), "Q7", "QAV-ZEK" if minutes % 2 else "ZEK-QAV", 2)
        for minutes in range(-40, 80)
    ]
    training_df = table(
        spark, "DepDelay double, Carrier string, Route string, DayOfWeek int", rows
    )
    stages = [
        Bucketizer(
            splits=[-float("inf"), -15, 0, 30, float("inf")],
            inputCol="DepDelay",
            outputCol="Class",
        ),
        StringIndexer(inputCol="Carrier", outputCol="Carrier_index"),
        StringIndexer(inputCol="Route", outputCol="Route_index"),
        VectorAssembler(
            inputCols=["DepDelay", "DayOfWeek", "Carrier_index", "Route_index"],
            outputCol="Vector",
        ),
        RandomForestClassifier(
            featuresCol="Vector",
            labelCol="Class",
            predictionCol="Answer",
            numTrees=5,
            seed=1,
        ),
    ]
    pipeline_model = Pipeline(stages=stages).fit(training_df)
    with pytest.raises(ValueError, match="VectorAssembler"):
        ShippedModel.load(spark, str(tmp_path))
    for name, stage in zip("edcba", pipeline_model.stages):
        stage.save(str(tmp_path / name))

    exported_model = ShippedModel.load(spark, str(tmp_path))
    requests_df = make_queued_requests(
        spark,
        [
            {"dep_delay": row[0], "origin": row[2][:3], "dest": row[2][4:]}
            for row in rows
        ],
    )
    expected = collect_sorted_rows(
        pipeline_model.transform(training_df), "DepDelay", "Route", "Answer"
    )
    assert (
        collect_sorted_rows(
            exported_model.score_requests(requests_df),
            "dep_delay",
            "route",
            "prediction",
        )
        == expected
    )
    assert collect_column(
        exported_model.score_requests(
            make_queued_requests(spark, [{"carrier": "unseen"}])
        ),
        "prediction",
    ) == [2.0]


def test_exported_classifier_matches_original_predictions(
    spark, odd_dir, tmp_path, classifier
):
    tasks_df = filter_scorable(read_input(spark, odd_dir, "prediction_tasks"))
    export_model(classifier, str(tmp_path))
    exported_model = ShippedModel.load(spark, str(tmp_path))
    assert collect_sorted_rows(
        exported_model.score_requests(tasks_df)
    ) == collect_sorted_rows(classifier.score_requests(tasks_df))


def test_export_enforces_separate_label_size_limit(tmp_path, classifier, as_if_huge):
    with pytest.raises(ValueError, match="too many values"):
        export_model(classifier, str(tmp_path), max_label_bytes=2_000)
    export_model(classifier, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 7
