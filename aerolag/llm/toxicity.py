"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Labelled texts are split into folds. Because the lexicon is learned from the same texts, features are computed with
out-of-fold lexicons, so the trees train on the match rates they will see in unseen text. The last fold is held out
from tree training and used to calibrate the scores.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm.arrays import split_batches
from aerolag.llm.corpus import flatten_row_struct, text_or_empty
from aerolag.llm.packed import Batches
from aerolag.llm.scratch import materialize
from aerolag.llm.toxicity_features import FEATURES, Tokens, build_feature_matrix
from aerolag.operators.ranking import first_positions
from aerolag.sources.files import read_text, write_text

Lexicon = Mapping[tuple[int, str], float]

_FOLDS = 5
_BLOCK_BYTES = 4 * 1024**2
_TREE_SETTINGS = {"maxDepth": 3, "maxBins": 128, "stepSize": 0.3, "seed": 0}
_MIN_TEXTS_PER_LEAF = 30
_NEGLIGIBLE_WEIGHT = 1e-6
_LEXICON_TERMS = 1000
_MAX_VOTES_PER_TEXT = 3
# A term needs at least this log-likelihood ratio, and most of its occurrences must be in toxic texts.
_MIN_EVIDENCE = 6.0
_MIN_PRECISION = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining a learned lexicon of words and stems, boosted trees and a calibrator."""

    lexicon: Lexicon
    stages: PipelineModel

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 20
    ) -> "ToxicityModel":
        """Train on the documents that have an entry in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

        At most ``max_rows`` labelled ids are sampled by hash. Null ids and other label values are ignored. Texts
        are deduplicated and treated as toxic if any of their labels is toxic. A model trained with no toxic
        examples, or no examples at all, scores every text below 0.5.
        """
        examples_df = _build_training_examples(docs, labels, max_rows)
        *fold_lexicons, full_lexicon = _build_fold_lexicons(examples_df)
        features_df = materialize(
            _with_features(examples_df, fold_lexicons), "toxicity-features"
        )

        # Dummy rows with negligible weight keep both fits defined for any labels and anchor the calibration endpoints.
        label = F.col("id").alias("label")
        dummy_df = docs.sparkSession.range(2, numPartitions=1).select(
            label, F.lit(_NEGLIGIBLE_WEIGHT).alias("weight")
        )
        dummy_train_df = dummy_df.filter("label = 0").withColumn(
            "features", array_to_vector(F.lit([0.0] * len(FEATURES)))
        )
        endpoints_df = dummy_df.withColumn("raw", F.col("label").cast("double"))

        gbt = GBTClassifier(
            maxIter=trees, weightCol="weight", predictionCol="", **_TREE_SETTINGS
        )
        # Leaves with only one or two texts would overfit to their writing style.
        gbt.setMinInstancesPerNode(
            min(1 + features_df.count() // 20, _MIN_TEXTS_PER_LEAF)
        )
        gbt_model = gbt.fit(
            dummy_train_df.union(
                features_df.filter(F.col("fold") < _FOLDS - 1).select(
                    dummy_train_df.columns
                )
            )
        )
        holdout_df = gbt_model.transform(
            features_df.filter(F.col("fold") == _FOLDS - 1)
        )
        raw_scores_df = holdout_df.select(
            "label", "weight", vector_to_array(F.col("probability"))[1].alias("raw")
        )
        return cls(
            full_lexicon,
            PipelineModel(
                [gbt_model, _fit_calibrator(endpoints_df.union(raw_scores_df))]
            ),
        )

    def score(self, docs: DataFrame, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Return ``columns`` plus ``score``, the probability that each row's text as a whole is toxic.

        The score depends only on the text, and null text is treated as empty. An existing ``score`` is replaced.
        """
        input_df = docs.select(
            F.struct(*columns).alias("row"), _valid_utf8_text(), F.lit(0).alias("fold")
        )
        scored_df = self.stages.transform(_with_features(input_df, [self.lexicon]))
        return flatten_row_struct(
            scored_df.withColumnRenamed("prediction", "score"), "score"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.stages.save(f"{path}/stages")
        entries = [[*term, value] for term, value in self.lexicon.items()]
        write_text(spark, f"{path}/lexicon.json", json.dumps(entries))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        entries = json.loads(read_text(spark, f"{path}/lexicon.json"))
        return cls(
            {(stem_length, term): value for stem_length, term, value in entries},
            PipelineModel.load(f"{path}/stages"),
        )


def is_holdout() -> Column:
    """Return whether ``doc_id`` is in the deterministic 20% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    scored_df = model.score(
        docs.select("text", F.struct("*").alias("original")), ["original"]
    )
    return scored_df.filter(F.col("score") < threshold).select("original.*")


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels_df = labels.filter(F.col("toxic").cast("int").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("long")).alias("label")
    )
    sample_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts_df = docs.select("doc_id", _valid_utf8_text()).join(
        F.broadcast(sample_df), "doc_id"
    )
    deduped_df = texts_df.groupBy("text").agg(
        F.max("label").alias("label"), F.lit(1.0).alias("weight")
    )
    examples_df = deduped_df.withColumn(
        "fold", F.pmod(F.xxhash64("text"), _FOLDS).cast("int")
    )
    return materialize(
        examples_df.sortWithinPartitions("fold", "text"), "toxicity-examples"
    )


def _build_fold_lexicons(examples_df: DataFrame) -> list[Lexicon]:
    """Return the out-of-fold lexicon for each fold, followed by the lexicon learned from all folds."""
    totals = np.ones((_FOLDS + 1, 2))
    for fold, label, count in examples_df.groupBy("fold", "label").count().collect():
        totals[np.arange(_FOLDS + 1) != fold, label] += count
    toxic_prior = F.lit((totals[:, 1] / totals.sum(axis=1)).tolist())[F.col("left_out")]

    counts_df = examples_df.mapInArrow(
        _count_terms, "stem int, term string, fold int, toxic long, clean long"
    )
    out_of_fold_sums = [
        F.struct(
            *(
                F.sum((F.col("fold") != fold).cast("int") * F.col(name)).alias(name)
                for name in ("toxic", "clean")
            )
        )
        for fold in range(_FOLDS + 1)
    ]
    terms_df = (
        counts_df.groupBy("stem", "term")
        .agg(F.array(*out_of_fold_sums).alias("sums"))
        .filter(F.col("sums")[_FOLDS]["toxic"] > 1)
    )
    terms_df = terms_df.select(
        "stem", "term", F.posexplode("sums").alias("left_out", "texts")
    )

    toxic = F.col("texts.toxic")
    clean = F.col("texts.clean")
    precision = F.try_divide(toxic, toxic + clean)
    clean_llr = F.when(
        clean > 0, clean * F.log((1 - precision) / (1 - toxic_prior))
    ).otherwise(0)
    candidates_df = terms_df.filter(
        precision > F.greatest(toxic_prior, F.lit(_MIN_PRECISION))
    )
    candidates_df = candidates_df.withColumn(
        "evidence", toxic * F.log(precision / toxic_prior) + clean_llr
    )
    candidates_df = candidates_df.filter(F.col("evidence") >= _MIN_EVIDENCE)
    lexicons = [{} for _ in totals]
    for row in first_positions(
        candidates_df,
        ["left_out"],
        [F.desc("evidence"), "stem", "term"],
        _LEXICON_TERMS,
    ).collect():
        # Evidence grows with the number of texts, so rescale every lexicon to the full sample size.
        lexicons[row.left_out][row.stem, row.term] = (
            row.evidence * totals[_FOLDS].sum() / totals[row.left_out].sum()
        )
    return [_prune_redundant_stems(lexicon) for lexicon in lexicons]


def _prune_redundant_stems(lexicon: Lexicon) -> Lexicon:
    """Drop stems with no more evidence than a longer term with that prefix, as they only add false positives."""
    redundant = {
        (length, term[:length])
        for (stem_length, term), evidence in lexicon.items()
        for length in range(1, stem_length or len(term) + 1)
        if lexicon.get((length, term[:length]), math.inf) <= evidence
    }
    return {key: evidence for key, evidence in lexicon.items() if key not in redundant}


def _fit_calibrator(raw_scores_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic calibrator. Most texts tie on the lowest score, so ties are pooled before the fit sorts them."""
    pooled_df = raw_scores_df.groupBy(F.round("raw", 3).alias("raw")).agg(
        (F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("label"),
        F.sum("weight").alias("weight"),
    )
    pooled_df = pooled_df.withColumn(
        "probability", array_to_vector(F.array(1 - F.col("raw"), "raw"))
    )
    return IsotonicRegression(
        featuresCol="probability", featureIndex=1, weightCol="weight"
    ).fit(pooled_df)


def _split_by_fold(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for block in split_batches(batches, "text", _BLOCK_BYTES):
        for fold in pc.unique(block["fold"]).to_pylist():
            yield fold, block.filter(pc.equal(block["fold"], fold))


def _count_terms(batches: Batches) -> Batches:
    """Count the occurrences of each word and stem in toxic and clean texts, per block.

    Within a text, a stem counts once per distinct word that starts with it, up to ``_MAX_VOTES_PER_TEXT``. Insults
    sharing a stem can then be learned from far fewer labels, even if the stem occasionally appears in clean texts.
    """
    for fold, block in _split_by_fold(batches):
        tokens = Tokens(block["text"])
        labels = block["label"].to_numpy()
        word_text_ids, word_ids, _ = _count_pairs(tokens.text, tokens.word)
        for stem_length, terms in tokens.terms():
            encoded = terms.dictionary_encode(null_encoding="encode")
            text_ids, term_ids, word_counts = _count_pairs(
                word_text_ids, encoded.indices.to_numpy()[word_ids]
            )
            num_terms = len(encoded.dictionary)
            counts = np.bincount(
                labels[text_ids] * num_terms + term_ids,
                word_counts.clip(max=_MAX_VOTES_PER_TEXT),
                2 * num_terms,
            )
            clean, toxic = counts.astype(np.int64).reshape(2, num_terms)
            term_cols = {
                "stem": np.full(num_terms, stem_length, np.int32),
                "term": encoded.dictionary,
            }
            count_cols = {
                "fold": np.full(num_terms, fold, np.int32),
                "toxic": toxic,
                "clean": clean,
            }
            yield pa.record_batch(term_cols | count_cols).drop_null()


def _count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(first << 32 | second, return_counts=True)
    return *divmod(pairs, 2**32), counts


def _with_features(df: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Replace ``text`` with a ``features`` vector computed using the lexicon for the row's ``fold``."""

    def featurize(batches: Batches) -> Batches:
        for fold, block in _split_by_fold(batches):
            features = pa.array(
                list(build_feature_matrix(block["text"], lexicons[fold]))
            )
            yield block.drop_columns("text").append_column("features", features)

    schema = (
        df.drop("text").withColumn("features", F.lit(None).cast("array<double>")).schema
    )
    return df.mapInArrow(featurize, schema).withColumn(
        "features", array_to_vector("features")
    )
