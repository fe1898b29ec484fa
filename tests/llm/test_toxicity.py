"""The insults in these tests are synthetic test data."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerolag.llm.toxicity import ToxicityModel, drop_toxic, is_holdout
from aerolag.llm.toxicity_features import FEATURES, build_feature_matrix
from aerolag.sources.inputs import read_input
from tests.llm.corpora import make_edge_case_corpus, random_text, table

LABELS = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark, data_dir):
    labels = read_input(spark, data_dir, "labels").filter(~is_holdout())
    return ToxicityModel.fit(read_input(spark, data_dir, "documents"), labels)


def extract_features(*texts, lexicon=None):
    return [
        dict(zip(FEATURES, row))
        for row in build_feature_matrix(pa.array(texts), lexicon or {})
    ]


def test_features_detect_obfuscation_and_measure_style():
    toxic, benign = extract_features("YOU ARE an “1d10t”, sooo d u m b!!", "a calm day")
    assert (
        toxic["insult_density"]
        == toxic["disguised_word_rate"]
        == toxic["stretched_word_rate"]
        == 1 / 9
    )
    assert (toxic["shouted_word_rate"], toxic["single_letter_rate"]) == (2 / 9, 4 / 9)
    assert (toxic["second_person_closeness"], toxic["addressed_share"]) == (1 / 4, 1)
    assert (
        toxic["capital_rate"] > 0
        and toxic["punctuation_rate"] > toxic["exclamation_rate"] > 0
    )
    assert {name for name, value in benign.items() if value} == {
        "log_words",
        "single_letter_rate",
    }


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["hello you", "blorgish blorg blor", "", "you"]
    lexicon = {(5, "blorg"): 70.0}
    batch_features = extract_features(*texts, lexicon=lexicon)
    assert batch_features == [
        extract_features(text, lexicon=lexicon)[0] for text in texts
    ]
    assert batch_features[1]["strong_terms"] == 2 and not any(
        batch_features[2].values()
    )


def test_accuracy_and_calibration_on_held_out_labels(spark, data_dir, model):
    scored_df = model.score(
        read_input(spark, data_dir, "documents").filter(is_holdout())
    )
    metrics = (
        scored_df.join(read_input(spark, data_dir, "labels"), "doc_id")
        .agg(
            F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int")).alias(
                "accuracy"
            ),
            F.avg((F.col("score") - F.col("toxic")) ** 2).alias("error"),
            F.var_pop("toxic").alias("error_of_guessing"),
        )
        .first()
    )
    assert metrics.accuracy >= 0.93 and metrics.error < metrics.error_of_guessing / 2


def test_edge_case_scores_match_after_save_and_load(spark, model, tmp_path):
    docs = table(spark, make_edge_case_corpus())
    model.save(spark, str(tmp_path))
    rows = model.score(docs).collect()
    assert rows == ToxicityModel.load(spark, str(tmp_path)).score(docs).collect()
    assert len(rows) == len(make_edge_case_corpus()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


def test_only_toxic_rows_are_dropped(spark, model):
    toxic_text = (
        f"{random_text(1, 20)} stupid {random_text(2, 9)} idiot, pathetic loser"
    )
    docs = table(
        spark,
        [
            (1, random_text(1, 40)),
            (1, toxic_text),
            (None, toxic_text),
            (None, None),
            (2, ""),
            (2, ""),
        ],
    )
    assert Counter(drop_toxic(docs, model).collect()) == Counter(
        row for row in docs.collect() if row.text != toxic_text
    )


def test_learns_stems_of_unknown_insults_from_bounded_sample(spark):
    def make_text(doc_id):
        insults = [
            f"zorbl{random_text(1000 * doc_id + n, 1)}"
            for n in range(3)
            if doc_id % 4 == 0
        ]
        benign_words = ["zorro", "zorba", "zorn"] if doc_id % 20 == 1 else []
        return " ".join([random_text(doc_id, 30), *insults, *benign_words])

    docs = table(spark, [(doc_id, make_text(doc_id)) for doc_id in range(500)])
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (0, 1),
        (None, 1),
        (401, None),
        (402, 7),
    ]
    fitted_model = ToxicityModel.fit(
        docs, table(spark, labels, LABELS), max_rows=200, trees=3
    )
    assert [term for term in fitted_model.lexicon if "zorbl".startswith(term[1])] == [
        (5, "zorbl")
    ]
    unlabelled_rows = fitted_model.score(docs.filter("doc_id >= 400")).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in unlabelled_rows)


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    untrained_model = ToxicityModel.fit(
        table(spark, []), table(spark, [], LABELS), trees=2
    )
    assert untrained_model.score(table(spark, [(1, "you idiot")])).first().score < 0.5
    assert drop_toxic(table(spark, []), untrained_model).count() == 0
